-- Packages by the weather at their first arrival at the origin hub.
WITH arrivals AS (
    SELECT DISTINCT ON (package_id)
        package_id, location_id, event_date AS date,
        package_id IN (SELECT package_id FROM stg_tracking_events WHERE event_type = 'WEATHER_DELAY') AS delayed
    FROM stg_tracking_events
    WHERE event_type = 'ARRIVED_AT_ORIGIN_HUB'
    ORDER BY event_timestamp, event_id
)
SELECT
    coalesce(condition, 'unknown') AS condition, count(*) AS packages, count(*) FILTER (delayed) AS delayed_packages,
    avg(delayed::INT) AS observed_delay_rate, avg(delay_probability) AS predicted_delay_rate,
    avg(is_on_time::INT) AS on_time_rate
FROM stg_packages
JOIN arrivals USING (package_id)
LEFT JOIN daily_weather USING (location_id, date)
GROUP BY ALL
