SELECT 'dim_product' AS table_name, * FROM (WITH listed AS $merge_product_versions FROM $column_inventory)
UNION ALL SELECT 'date_dims', *
FROM (WITH listed AS (SELECT * EXCLUDE (staged_rows) FROM $extend_date_dimension) FROM $column_inventory)
UNION ALL SELECT 'dim_brand', * FROM (WITH listed AS (FROM dim_brand) FROM $column_inventory)
UNION ALL SELECT 'mart_product', * FROM (WITH listed AS (FROM mart_product) FROM $column_inventory)
UNION ALL SELECT 'etl_log', * FROM (WITH listed AS (FROM etl_log) FROM $column_inventory)
