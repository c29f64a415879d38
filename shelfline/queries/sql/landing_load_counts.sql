SELECT retailer AS source, landing_day, count(*) AS rows_read, count(*) FILTER (is_junk) AS rows_rejected,
    rows_read - rows_rejected AS rows_kept,
    rows_kept - count(DISTINCT [product_name, price, screen_tech, camera_back, camera_front, chip, sim,
        network_support, ram, rom, battery, os, ip_rating, url, source]) FILTER (NOT is_junk) AS rows_repeated
FROM $judged_listings GROUP BY retailer, landing_day
