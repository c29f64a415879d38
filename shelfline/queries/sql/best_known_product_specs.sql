WITH sightings AS $named_sightings, votes AS (
    SELECT product_name, spec, trim(text, $white_space) AS value, count(*) AS votes, max(crawled_at) AS seen
    FROM sightings UNPIVOT (text FOR spec IN (
        screen_tech, camera_back, camera_front, chip, sim, network_support, ram, rom, battery, os, ip_rating))
    GROUP BY ALL
), winners AS (
    SELECT product_name, spec, first(value ORDER BY votes DESC, seen DESC NULLS LAST, value) AS value
    FROM votes WHERE value NOT IN ('', 'Không tìm thấy') GROUP BY ALL
)
FROM (SELECT product_name, count(*) AS sightings FROM sightings GROUP BY ALL)
LEFT JOIN (FROM winners PIVOT (first(value) FOR spec IN (
    screen_tech, camera_back, camera_front, chip, sim, network_support, ram, rom, battery, os, ip_rating)
)) USING (product_name)
