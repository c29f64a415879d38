WITH amounts AS (
    SELECT listing_id, regexp_replace(price, '[^0-9.,]', '', 'g') AS amount,
        trim(regexp_replace(price, '[đ.,]', '', 'g'), $white_space) AS bare
    FROM raw_listings
), vietnamese AS (
    SELECT listing_id, if(regexp_full_match(amount, '\d*\.\d{3}'), replace(amount, '.', ''), amount) AS amount FROM amounts
)
SELECT listing_id, $amount_as_money AS price_auto, price_vi,
    if(regexp_full_match(bare, '[+-]?\d+'), TRY_CAST(bare AS DOUBLE), 0) AS price_mart
FROM amounts JOIN (SELECT listing_id, $amount_as_money AS price_vi FROM vietnamese) USING (listing_id)
