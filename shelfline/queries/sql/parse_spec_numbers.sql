WITH found AS (
    SELECT DISTINCT row_id, regexp_extract(battery, '(?i)(\d(?:[\d.,]*\d)?) *mAh', 1) AS charge,
        [regexp_extract(upper(text), '(\d(?:[\d.,]*\d)?) *([MGT])B', ['number', 'unit'])
         FOR text IN [ram, rom]] AS amounts
    FROM stg_products
), sized AS (
    SELECT *, [TRY_CAST(replace(amount.number, ',', '.') AS DOUBLE)
        * CASE amount.unit WHEN 'M' THEN 1 / 1024 WHEN 'G' THEN 1 ELSE 1024 END FOR amount IN amounts] AS gb
    FROM found
)
SELECT row_id, gb[1] AS ram_gb, gb[2] AS storage_gb,
    TRY_CAST(regexp_replace(charge, '[.,]', '', 'g') AS INTEGER) AS battery_mah
FROM sized
