WITH renames AS (
    SELECT unnest(['Tên sản phẩm', 'Công nghệ màn hình', 'Cam sau', 'Cam trước', 'Chip', 'Sim',
                   'Hỗ trợ mạng', 'RAM', 'ROM', 'Pin', 'Hệ điều hành', 'Kháng nước bụi', 'URL',
                   'Nguồn', 'brand', 'category']) AS field,
        unnest(['product_name', 'screen_tech', 'camera_back', 'camera_front', 'chip', 'sim',
                'network_support', 'ram', 'rom', 'battery', 'os', 'ip_rating', 'url', 'source',
                'brand', 'category']) AS renamed
), incoming AS (
    SELECT coalesce(renamed, field) AS column_name, renamed IS NULL AS is_added, count(*) AS new_values
    FROM $land_open_schema LEFT JOIN renames USING (field)
    WHERE field != 'Giá' GROUP BY ALL
), old_counts AS (
    SELECT list_value(UNPACK(COLUMNS(*))) AS counts, json_keys(to_json(counted)) AS names
    FROM (SELECT count(COLUMNS(*)) FROM dim_product) counted
), old AS (
    SELECT unnest(names) AS column_name, false AS is_added, unnest(counts) AS old_values,
        generate_subscripts(names, 1) AS old_ordinal
    FROM old_counts
)
SELECT column_name, (row_number() OVER (ORDER BY old_ordinal NULLS LAST, column_name))::INTEGER AS ordinal,
    is_added, coalesce(old_values, 0) AS old_values,
    coalesce(new_values, 0) AS new_values
FROM old FULL JOIN incoming USING (column_name, is_added)
