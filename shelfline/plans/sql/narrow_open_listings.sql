WITH declared(field, width) AS (
    VALUES ('Tên sản phẩm', 255), ('Giá', NULL), ('Nguồn', 100), ('Công nghệ NFC', 10),
        ('Hỗ trợ mạng', 10), ('Cổng sạc', 20), ('Hệ điều hành', 50), ('Chỉ số kháng nước, bụi', 10),
        ('Cảm biến vân tay', 50), ('Wi-Fi', 20), ('Bluetooth', 10), ('Thẻ SIM', 50), ('Loại CPU', 50)
), cells AS (
    SELECT field, value,
        if(regexp_full_match(value, '(\d+|\d{1,3}(\.\d{3})+|\d{1,3}(,\d{3})+) ?(đ|₫|VND|VNĐ)'),
           regexp_replace(value, '\D', '', 'g'), value) AS amount,
        TRY_CAST(amount AS DECIMAL(15, 2)) = TRY_CAST(amount AS DECIMAL(38, 20)) AS is_money
    FROM $land_open_schema
)
SELECT field, coalesce('varchar(' || width || ')', 'decimal(15,2)') AS declared_type,
    count(*) AS filled,
    count(*) FILTER (coalesce(length(value) > width, is_money IS NOT TRUE)) AS misfits,
    misfits = 0 AS is_narrowed
FROM cells JOIN declared USING (field) GROUP BY field, width
