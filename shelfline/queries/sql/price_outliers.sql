SELECT row_id, product_name, sale_price_vnd, median(sale_price_vnd::DOUBLE) OVER product AS median_price,
    CASE WHEN sale_price_vnd > 5 * median_price THEN 'high'
         WHEN sale_price_vnd * 5 < median_price THEN 'low' END AS direction
FROM $named_sightings WHERE sale_price_vnd > 0
WINDOW product AS (PARTITION BY product_name)
QUALIFY count(*) OVER product >= 3 AND direction IS NOT NULL
