-- The column amount, which holds only digits, dots and commas, as a number.
TRY_CAST(nullif(regexp_extract(
    CASE WHEN amount LIKE '%.%' AND amount LIKE '%,%' THEN
             if(regexp_matches(amount, ',[0-9]*$'),
                replace(replace(amount, '.', ''), ',', '.'), replace(amount, ',', ''))
         WHEN regexp_matches(amount, ',.*,|,[0-9]{3}$') THEN replace(amount, ',', '')
         WHEN amount LIKE '%.%.%' THEN replace(amount, '.', '')
         ELSE replace(amount, ',', '.') END,
    '^([0-9]+\.?[0-9]*|\.[0-9]+)$'), '') AS DECIMAL(15, 2))
