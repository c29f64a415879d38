-- The attributes of a row as a list of stripped texts, null as empty.
[coalesce(trim(text, $white_space), '') FOR text IN [
    url, product_name, sale_price_vnd::VARCHAR, screen_tech, camera_back, camera_front, chip, sim,
    network_support, ram, rom, battery, os, ip_rating, source, brand, category]]
