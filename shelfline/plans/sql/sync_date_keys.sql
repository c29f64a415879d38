SELECT row_id, crawled_at,
    if(lower(tidied) IN ('', 'nan', 'none', 'nat', 'null'), NULL, tidied) AS old_date_key,
    $day_number AS date_key
FROM (SELECT *, trim(regexp_replace(date_key, '\.0$', ''), $white_space) AS tidied FROM stg_products)
