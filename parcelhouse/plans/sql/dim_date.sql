-- The calendar from 2020 to 2030.
SELECT
    strftime(day, '%Y%m%d')::BIGINT AS date_key, day AS full_date,
    year(day) AS year, quarter(day) AS quarter, month(day) AS month, monthname(day) AS month_name,
    week(day) AS week_of_year, dayofweek(day) + 1 AS day_of_week, dayname(day) AS day_name,
    isodow(day) > 5 AS is_weekend,
    regexp_matches(strftime(day, '%m-%d %a'), '01-01|07-04|12-25|11-2[2-8] Thu') AS is_holiday,
    year(day) AS fiscal_year, quarter(day) AS fiscal_quarter,
    (day - INTERVAL 1 YEAR)::DATE AS prior_year_date,
    (day - INTERVAL 1 MONTH)::DATE AS prior_month_date,
    day - 7 AS prior_week_date
FROM (SELECT unnest(generate_series(DATE '2020-01-01', DATE '2030-12-31', INTERVAL 1 DAY))::DATE AS day)
