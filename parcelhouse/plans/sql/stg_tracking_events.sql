-- Current scans with the whole hours since the package's previous one.
SELECT
    event_id, package_id, location_id, driver_id, vehicle_id,
    upper(regexp_replace(event_type, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS event_type,
    event_timestamp,
    event_timestamp::DATE AS event_date,
    hour(event_timestamp) AS event_hour,
    (epoch_us(event_timestamp) - epoch_us(lag(event_timestamp) OVER history)) // 3600000000 AS hours_since_last_event,
    latitude, longitude, notes, _loaded_at
FROM current_events
WINDOW history AS (PARTITION BY package_id ORDER BY event_timestamp, event_id)
