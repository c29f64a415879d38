SELECT file_name,
    CASE WHEN NOT file_name GLOB '*_*_*.json' THEN 'ignored'
         WHEN trim(content, $white_space) = '' OR NOT is_wrapped AND len(f.records) = 0 THEN 'empty'
         WHEN document IS NULL THEN 'corrupt'
         WHEN is_wrapped OR f.records IS NULL THEN 'wrong_shape' ELSE 'ok' END AS status,
    if(status = 'ok', len(f.records), 0) AS records,
    (SELECT count(*) FROM $import_crawl_files l
     WHERE l.file_name = f.file_name
        AND (coalesce(trim(product_name, $white_space), '') = '' OR product_name = 'Không tìm thấy')
    ) AS junk_records
FROM $file_record_lists f
