-- Consecutive located scans of a package at different places.
SELECT
    lag(location_id) OVER history AS source, location_id AS target,
    (epoch_us(event_timestamp) - epoch_us(lag(event_timestamp) OVER history)) // 60000000 AS minutes
FROM current_events
WHERE location_id IS NOT NULL
WINDOW history AS (PARTITION BY package_id ORDER BY event_timestamp, event_id)
QUALIFY source <> target
