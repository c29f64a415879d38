SELECT crawled_at::DATE AS crawl_day, count(*) AS unmatched_rows, count(DISTINCT source) AS sources
FROM stg_products WHERE $day_number IS NULL GROUP BY ALL
