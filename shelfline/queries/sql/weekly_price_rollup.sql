SELECT CASE grouping(week_start, brand, category)
        WHEN 0 THEN 'category' WHEN 1 THEN 'brand' WHEN 3 THEN 'week' ELSE 'all' END AS level,
    week_start, brand, category, count(DISTINCT product_name) AS products, count(*) AS prices,
    min(sale_price_vnd) AS min_price, max(sale_price_vnd) AS max_price, avg(sale_price_vnd) AS avg_price,
    median(sale_price_vnd::DOUBLE) AS median_price
FROM (SELECT *, date_trunc('week', crawl_day)::DATE AS week_start FROM $closing_prices)
GROUP BY ROLLUP (week_start, brand, category) HAVING count(*) > 0
