-- The records of all JSON files, in the listing columns.
SELECT * FROM $listed_records WHERE file_name GLOB '*.json'
