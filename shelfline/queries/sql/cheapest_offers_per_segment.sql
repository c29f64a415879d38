WITH offers AS (
    FROM $priced_sightings
    QUALIFY row_number() OVER (PARTITION BY product_name, source ORDER BY crawled_at DESC, row_id) = 1
)
SELECT category, ram_gb, storage_gb,
    (row_number() OVER (PARTITION BY category, ram_gb, storage_gb
                        ORDER BY sale_price_vnd, product_name, source))::INTEGER AS place,
    product_name, source, sale_price_vnd
FROM offers JOIN $parse_spec_numbers USING (row_id)
WHERE ram_gb IS NOT NULL AND storage_gb IS NOT NULL QUALIFY place <= 3
