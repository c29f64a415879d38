-- The dimension's rows with stripped names, and each row's place in its product's history.
SELECT *, row_number() OVER (PARTITION BY product_name ORDER BY version_no, product_id) AS place
FROM (
    SELECT * REPLACE (trim(product_name, $white_space) AS product_name), $attribute_texts AS texts
    FROM dim_product
)
