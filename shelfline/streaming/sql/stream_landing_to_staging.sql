WITH landed AS (FROM raw_listings), outcomes AS (
    SELECT listing_id,
        CASE WHEN is_junk THEN 'junk_name' WHEN c.crawled_at IS NULL THEN 'unreadable_date'
             ELSE 'kept' END AS outcome,
        c.product_name, c.sale_price_vnd, c.source, c.brand, c.crawled_at
    FROM $judged_listings LEFT JOIN $cleaned_listings c USING (listing_id)
)
SELECT *, count(*) OVER (PARTITION BY outcome) AS ledger_rows FROM outcomes
