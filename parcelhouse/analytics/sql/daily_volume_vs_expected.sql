-- Each day's packages beside its share of all packages by calendar weight.
WITH days AS (
    SELECT unnest(generate_series(DATE '2023-01-01', DATE '2024-12-31', INTERVAL 1 DAY))::DATE AS day
), holidays AS (
    SELECT unnest([
        '2024-01-01', '2024-01-15', '2024-02-19', '2024-05-27', '2024-07-04',
        '2024-09-02', '2024-10-14', '2024-11-11', '2024-11-28', '2024-12-25'
    ])::DATE AS holiday
), weighted AS (
    SELECT
        day AS created_date,
        (SELECT count(*) FROM stg_packages p WHERE p.created_date = day) AS packages,
        if(isodow(day) <= 5, 1.3, 0.6)::DOUBLE * if(month(day) >= 10, 1.5, 1)
        * if(strftime(day, '%m-%d') BETWEEN '11-25' AND '11-30', 2, 1)
        * coalesce((
            SELECT product(1.8 * (1 - abs(day - holiday) / 14)) FROM holidays
            WHERE year(day) = 2024 AND abs(day - holiday) <= 7
        ), 1) AS calendar_weight
    FROM days
)
SELECT
    *, sum(packages) OVER () * calendar_weight / sum(calendar_weight) OVER () AS expected_packages,
    packages / nullif(expected_packages, 0) AS volume_ratio
FROM weighted
