-- What each column of `listed` holds.
SELECT unnest(names) AS column_name, generate_subscripts(names, 1)::INTEGER AS ordinal, row_count,
    row_count - unnest(filled) AS null_values, unnest(different) AS distinct_values
FROM (SELECT count(*) AS row_count FROM listed), (
    SELECT list_value(UNPACK(COLUMNS(*))) AS filled, json_keys(to_json(counted)) AS names
    FROM (SELECT count(COLUMNS(*)) FROM listed) counted
), (
    SELECT list_value(UNPACK(COLUMNS(*))) AS different
    FROM (SELECT count(DISTINCT COLUMNS(*)) FROM listed)
)
