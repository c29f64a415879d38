-- The brand of the column product_name.
coalesce(
    [CASE word WHEN 'IPHONE' THEN 'Apple' WHEN 'POCO' THEN 'Xiaomi' ELSE word[1] || lower(word[2:]) END
     FOR word IN ['IPHONE', 'SAMSUNG', 'XIAOMI', 'OPPO', 'REALME', 'VIVO', 'NOKIA', 'TECNO', 'HONOR',
                  'SONY', 'ASUS', 'INFINIX', 'POCO', 'NOTHING', 'NUBIA', 'GOOGLE', 'VSMART']
     IF contains(upper(product_name), word)][1],
    'Other'
)
