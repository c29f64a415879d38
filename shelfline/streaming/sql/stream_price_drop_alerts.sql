WITH days AS $closing_prices
SELECT d.product_name, d.source, d.crawl_day, d.sale_price_vnd, max(e.sale_price_vnd) AS recent_high
FROM days d JOIN days e ON e.product_name = d.product_name AND e.source = d.source
    AND d.crawl_day - e.crawl_day BETWEEN 1 AND 7
GROUP BY ALL HAVING d.sale_price_vnd * 10 <= recent_high * 9
