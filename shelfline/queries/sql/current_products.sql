SELECT * EXCLUDE (crawled_at, date_key, effective_end, is_current, texts, place)
FROM $current_versions WHERE product_name != ''
