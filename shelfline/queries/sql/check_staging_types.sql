SELECT column_name, length_limit, count(value) AS filled,
    count(*) FILTER (length(value) > length_limit) AS too_long,
    max(length(value))::INTEGER AS max_length, too_long = 0 AS fits
FROM (VALUES ('product_name', 255), ('source', 100), ('brand', 50), ('category', 50), ('os', 50),
             ('network_support', 10), ('date_key', 8)) limits(column_name, length_limit)
LEFT JOIN (FROM stg_products UNPIVOT (value FOR column_name IN (
    product_name, source, brand, category, os, network_support, date_key))) USING (column_name)
GROUP BY column_name, length_limit
