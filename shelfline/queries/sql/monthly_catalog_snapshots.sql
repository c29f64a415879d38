WITH months AS (
    SELECT unnest(generate_series(
        date_trunc('month', min(effective_start))::TIMESTAMP, max(effective_start), INTERVAL 1 MONTH)) AS instant
    FROM dim_product
), valid AS (
    SELECT instant::DATE AS snapshot_day, brand, if(sale_price_vnd > 0, sale_price_vnd, NULL) AS price
    FROM months JOIN $product_versions
        ON effective_start <= instant AND instant < coalesce(effective_end, 'infinity')
    QUALIFY row_number() OVER (
        PARTITION BY instant, product_name ORDER BY effective_start DESC, product_id DESC) = 1
)
SELECT snapshot_day, brand, count(*) AS products, count(price) AS priced_products,
    min(price) AS min_price, max(price) AS max_price, avg(price) AS avg_price
FROM valid GROUP BY ALL
