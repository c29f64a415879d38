-- One row per version and attribute, empty text as null.
SELECT product_name, product_id, place, effective_start, nullif(unnest(texts), '') AS value,
    unnest(['url', 'product_name', 'sale_price_vnd', 'screen_tech', 'camera_back', 'camera_front', 'chip',
            'sim', 'network_support', 'ram', 'rom', 'battery', 'os', 'ip_rating', 'source', 'brand',
            'category']) AS attribute
FROM $product_versions
