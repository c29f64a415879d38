-- The rows of `landed` as staging rows.
WITH typed AS (
    SELECT * REPLACE (trim(coalesce(source, 'CellphoneS'), $white_space) AS source),
        $brand_in_name AS brand, $category_in_name AS category, $amount_as_money AS sale_price_vnd
    FROM (SELECT *, regexp_replace(price, '[^0-9.,]', '', 'g') AS amount FROM $stamped_listings)
    WHERE trim(product_name, $white_space) != '' AND product_name != 'Không tìm thấy'
        AND crawled_at IS NOT NULL
), nulled AS (
    SELECT listing_id, sale_price_vnd, brand, category, crawled_at, date_key,
        [text FOR text IN [COLUMNS(['url', 'product_name', 'screen_tech', 'camera_back', 'camera_front',
            'chip', 'sim', 'network_support', 'ram', 'rom', 'battery', 'os', 'ip_rating', 'source'])]
         IF trim(text, $white_space) NOT IN ('', 'nan', 'None', 'NaT', '<NA>')][1]
    FROM typed
)
SELECT listing_id, url, product_name, sale_price_vnd, screen_tech, camera_back, camera_front, chip, sim,
    network_support, ram, rom, battery, os, ip_rating, source, brand, category, crawled_at, date_key
FROM nulled
