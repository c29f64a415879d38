SELECT * REPLACE (lower(trim(status, $white_space)) AS status) FROM etl_log
