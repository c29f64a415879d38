SELECT CASE WHEN url ILIKE '%iphone%' THEN 'Apple' WHEN url ILIKE '%samsung%' THEN 'Samsung'
            WHEN url ILIKE '%xiaomi%' THEN 'Xiaomi' WHEN url ILIKE '%oppo%' THEN 'OPPO'
            WHEN url ILIKE '%tecno%' THEN 'TECNO' WHEN url ILIKE '%honor%' THEN 'HONOR'
            ELSE 'Khác' END AS brand,
    count(*) AS listings
FROM raw_listings GROUP BY ALL
