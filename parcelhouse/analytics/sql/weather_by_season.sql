-- Facility days by region, season and condition.
WITH grouped AS (
    SELECT
        region,
        CASE
            WHEN month(date) IN (3, 4, 5) THEN 'spring' WHEN month(date) IN (6, 7, 8) THEN 'summer'
            WHEN month(date) IN (9, 10, 11) THEN 'fall' ELSE 'winter'
        END AS season,
        coalesce(MAP {77: 'snow', 82: 'heavy_rain', 85: 'snow', 86: 'heavy_snow', 99: 'thunderstorm'}[code], condition)
            AS condition,
        count(*) AS location_days, avg(temperature_f) AS avg_temperature_f,
        sum(precipitation_in) AS total_precipitation_in
    FROM daily_weather LEFT JOIN stg_locations USING (location_id)
    GROUP BY ALL
)
SELECT grouped.*, chance::DOUBLE AS delay_probability, hours::DOUBLE AS expected_delay_hours
FROM grouped
JOIN (VALUES
    ('clear', 0.02, 0), ('partly_cloudy', 0.03, 0), ('cloudy', 0.05, 0), ('light_rain', 0.1, 1), ('rain', 0.2, 2),
    ('heavy_rain', 0.35, 4), ('thunderstorm', 0.5, 6), ('snow', 0.4, 4), ('heavy_snow', 0.7, 12), ('fog', 0.15, 2)
) AS delays (condition, chance, hours) USING (condition)
