WITH daily AS (
    SELECT retailer AS source, landing_day, field, count(*) AS listings,
        count(*) FILTER (trim(value, $white_space)
                         NOT IN ('', 'Không tìm thấy', 'nan', 'None', 'NaT', '<NA>')) AS filled
    FROM $judged_listings UNPIVOT INCLUDE NULLS (value FOR field IN (product_name, price, screen_tech,
        camera_back, camera_front, chip, sim, network_support, ram, rom, battery, os, ip_rating))
    WHERE retailer IS NOT NULL GROUP BY ALL
)
SELECT *, filled / listings AS fill_rate, lag(filled / listings) OVER days AS previous_rate,
    coalesce(2 * filled * lag(listings) OVER days < lag(filled) OVER days * listings, false) AS dropped
FROM daily WINDOW days AS (PARTITION BY source, field ORDER BY landing_day)
