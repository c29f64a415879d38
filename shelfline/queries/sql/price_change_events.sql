WITH days AS (
    SELECT *, lag(sale_price_vnd) OVER offer AS old_price, first(crawl_day) OVER offer AS first_day
    FROM $closing_prices WINDOW offer AS (PARTITION BY product_name, source ORDER BY crawl_day)
)
SELECT product_name, source, crawl_day, old_price, sale_price_vnd AS new_price,
    new_price::DOUBLE / old_price::DOUBLE AS price_ratio,
    (crawl_day - coalesce(lag(crawl_day) OVER (PARTITION BY product_name, source ORDER BY crawl_day),
                          first_day))::INTEGER AS days_held
FROM days WHERE sale_price_vnd != old_price
