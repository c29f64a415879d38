SELECT * FROM $named_sightings
WHERE source IS NOT NULL AND crawled_at IS NOT NULL AND sale_price_vnd > 0
