SELECT * EXCLUDE (record, modified_at, is_wrapped) FROM $file_listings
WHERE file_name GLOB '*_*_*.json' AND NOT is_wrapped
