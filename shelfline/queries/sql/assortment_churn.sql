WITH numbered AS (
    SELECT *, dense_rank() OVER (PARTITION BY source ORDER BY crawl_day) AS crawl FROM $listed_days
), neighboured AS (
    SELECT *, lag(crawl) OVER offer AS before, lead(crawl) OVER offer AS after FROM numbered
    WINDOW offer AS (PARTITION BY product_name, source ORDER BY crawl)
)
SELECT source, crawl_day, count(*) AS listed, count(*) FILTER (before IS NULL) AS first_seen,
    count(*) FILTER (before < crawl - 1) AS returned,
    lag(count(*) FILTER (after IS DISTINCT FROM crawl + 1), 1, 0)
        OVER (PARTITION BY source ORDER BY crawl_day) AS gone
FROM neighboured GROUP BY source, crawl_day
