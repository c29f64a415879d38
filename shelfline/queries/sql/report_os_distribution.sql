SELECT os, count(*) AS products,
    (floor(1000 * count(*) / sum(count(*)) OVER () + 0.5) / 10)::DECIMAL(4, 1) AS percent
FROM mart_product WHERE os IS NOT NULL GROUP BY os
