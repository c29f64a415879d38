SELECT file_name, position, unnest(map_keys(cells)) AS field, unnest(map_values(cells)) AS value
FROM (
    SELECT file_name, position, map_from_entries(
        [cell FOR cell IN map_entries(json_transform(record, '"MAP(VARCHAR, VARCHAR)"'))
         IF cell.value IS NOT NULL]) AS cells
    FROM $file_listings
)
