-- Each crawl file with its list of records, which is null unless all are objects.
WITH parsed AS (
    SELECT *, TRY_CAST(content AS JSON) AS document FROM crawl_files
), unwrapped AS (
    SELECT *, json_type(document) = 'OBJECT' AS is_wrapped,
        CASE WHEN json_type(document) = 'ARRAY' THEN document
             WHEN json_type(document, 'data') = 'ARRAY' THEN document -> 'data'
             ELSE [m FOR m IN json_extract(document, '$.*') IF json_type(m) = 'ARRAY'][1]
        END AS list
    FROM parsed
)
SELECT *, if(list_has_all(['OBJECT'], json_type(list, '$[*]')), json_extract(list, '$[*]'), NULL) AS records
FROM unwrapped
