WITH numbered AS (
    SELECT *, max(crawl_day) OVER (PARTITION BY source) AS last_crawl,
        dense_rank() OVER (PARTITION BY source ORDER BY crawl_day)
            - row_number() OVER (PARTITION BY source, product_name ORDER BY crawl_day) AS spell
    FROM $listed_days
)
SELECT product_name, source, min(crawl_day) AS first_day, max(crawl_day) AS last_day,
    count(*) AS crawl_days, max(crawl_day) = max(last_crawl) AS is_open
FROM numbered GROUP BY product_name, source, spell
