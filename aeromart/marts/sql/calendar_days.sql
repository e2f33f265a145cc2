-- The date dimension.
SELECT strftime(day, '%Y%m%d')::BIGINT AS date_key, day::DATE AS full_date, year(day) AS year,
    quarter(day) AS quarter, month(day) AS month_number, strftime(day, '%b') AS month_name,
    week(day) AS week_of_year, day(day) AS day_of_month, isodow(day) % 7 AS day_of_week_number,
    strftime(day, '%a') AS day_of_week_name, isodow(day) > 5 AS is_weekend,
    ['Winter', 'Spring', 'Summer', 'Autumn'][quarter(day + INTERVAL 1 MONTH)] AS season
FROM range(TIMESTAMP '2024-01-01', TIMESTAMP '2027-01-01', INTERVAL 1 DAY) AS days (day)
