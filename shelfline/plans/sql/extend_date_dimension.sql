WITH days AS (
    SELECT unnest(generate_series(
        DATE '2005-01-01', make_date(greatest(max(year(crawled_at)), 2025), 12, 31), INTERVAL 1 DAY
    ))::DATE AS day
    FROM stg_products
)
SELECT (day - DATE '2004-12-31')::INTEGER AS date_sk, day AS full_date, date_sk AS day_since_2005,
    date_diff('month', DATE '2004-12-31', day)::INTEGER AS month_since_2005,
    dayname(day) AS day_of_week, monthname(day) AS calendar_month,
    strftime(day, '%Y') AS calendar_year, strftime(day, '%Y-%b') AS calendar_year_month,
    dayofmonth(day)::INTEGER AS day_of_month, dayofyear(day)::INTEGER AS day_of_year,
    strftime(day, '%U')::INTEGER + 1 AS week_of_year_sunday,
    printf('%d-W%02d', year(day), week_of_year_sunday) AS year_week_sunday,
    date_trunc('week', day)::DATE - 1 AS week_sunday_start,
    strftime(day, '%W')::INTEGER + 1 AS week_of_year_monday,
    printf('%d-W%02d', year(day), week_of_year_monday) AS year_week_monday,
    date_trunc('week', day)::DATE AS week_monday_start, 'Non-Holiday' AS holiday,
    if(isodow(day) > 5, 'Weekend', 'Weekday') AS day_type,
    (SELECT count(*) FROM stg_products WHERE crawled_at::DATE = day) AS staged_rows
FROM days
