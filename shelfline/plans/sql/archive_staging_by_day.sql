SELECT DISTINCT s.*, date_sk, year_week_monday
FROM stg_products s JOIN $extend_date_dimension ON full_date = crawled_at::DATE
WHERE day_type = 'Weekend' AND product_name IS NOT NULL
