SELECT product_name, row_id, source, sale_price_vnd, crawled_at,
    sha256(list_aggregate($attribute_texts, 'string_agg', '||')) AS record_hash
FROM $named_sightings
QUALIFY row_number() OVER (PARTITION BY product_name ORDER BY crawled_at DESC NULLS LAST, row_id) = 1
