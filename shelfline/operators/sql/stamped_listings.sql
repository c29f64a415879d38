-- The rows of `landed` with their crawl time and day key.
SELECT *, strftime(crawled_at, '%Y%m%d') AS date_key
FROM (
    SELECT * EXCLUDE (given),
        CASE WHEN coalesce(crawl_date, '') = '' THEN created_at
             WHEN regexp_full_match(given, '\d\d?/\d\d?/\d{4}') THEN try_strptime(given, '%d/%m/%Y')
             WHEN regexp_full_match(given, '\d{4}-\d\d?-\d\d?') THEN try_strptime(given, '%Y-%m-%d')
             WHEN regexp_full_match(given, '\d\d?-\d\d?-\d{4}') THEN try_strptime(given, '%d-%m-%Y')
             WHEN regexp_full_match(given, '\d\d?/\d\d?/\d{4} \d\d?:\d\d?:\d\d?')
                 THEN try_strptime(given, '%d/%m/%Y %H:%M:%S')
             WHEN regexp_full_match(given, '\d{8}') THEN try_strptime(given, '%Y%m%d') END AS crawled_at
    FROM (SELECT *, trim(crawl_date, $white_space) AS given FROM landed)
)
