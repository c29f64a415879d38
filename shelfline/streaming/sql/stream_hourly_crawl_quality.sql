SELECT retailer AS source, date_trunc('hour', created_at) AS hour_start, count(*) AS listings,
    count(*) FILTER (is_junk) AS junk_names,
    count(*) FILTER (NOT regexp_matches(coalesce(price, ''), '[0-9]')) AS missing_prices
FROM $judged_listings GROUP BY ALL
