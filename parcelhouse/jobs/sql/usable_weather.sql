-- The usable replies for active facilities, converted, with their body and weather code.
WITH replies AS (
    SELECT *, try_cast(body AS JSON) -> 'daily' AS daily
    FROM weather_payloads
    WHERE http_status = 200 AND location_id IN (
        SELECT location_id FROM locations WHERE is_active AND location_type IN ('hub', 'distribution_center')
    )
), readings AS (
    SELECT
        *,
        if(json_exists(daily, 'weathercode'), daily -> '$.weathercode[0]', '0') AS weathercode,
        if(json_exists(daily, 'temperature_2m_max'), daily -> '$.temperature_2m_max[0]', '70') AS high,
        if(json_exists(daily, 'temperature_2m_min'), daily -> '$.temperature_2m_min[0]', '50') AS low,
        if(json_exists(daily, 'precipitation_sum'), daily -> '$.precipitation_sum[0]', '0') AS rain
    FROM replies
    WHERE len(json_keys(daily)) > 0
), numbers AS (
    SELECT
        * EXCLUDE (high, low, rain), try_cast(weathercode::VARCHAR AS INT) AS code,
        try_cast(COLUMNS(['high', 'low', 'rain'])::VARCHAR AS DECIMAL(24, 10))
    FROM readings
)
SELECT
    location_id, request_date AS date, coalesce(condition, 'clear') AS condition,
    round((high + low) * 0.5 * 1.8 + 32, 1)::DOUBLE AS temperature_f,
    50::BIGINT AS humidity_pct, 10::DOUBLE AS wind_speed_mph,
    round(rain * 1000 / 254) / 100 AS precipitation_in, 10::DOUBLE AS visibility_miles,
    coalesce(chance, 0.02)::DOUBLE AS delay_probability, coalesce(hours, 0)::DOUBLE AS expected_delay_hours,
    fetched_at AS _loaded_at, body, code
FROM numbers
LEFT JOIN (VALUES
    ([1], 'partly_cloudy', 0.03, 0), ([2], 'partly_cloudy', 0.05, 0), ([3], 'cloudy', 0.05, 0),
    ([45, 48], 'fog', 0.15, 2), ([51, 61], 'light_rain', 0.1, 1), ([53, 63, 80], 'rain', 0.2, 2),
    ([55, 65, 81], 'heavy_rain', 0.35, 4), ([71], 'snow', 0.4, 4), ([73], 'snow', 0.5, 6),
    ([75], 'heavy_snow', 0.7, 12), ([95, 96], 'thunderstorm', 0.5, 6)
) AS conditions (codes, condition, chance, hours) ON list_contains(codes, code)
WHERE weathercode IS NOT NULL AND high + low + rain IS NOT NULL
