-- Every package's scans, numbered, with city and state.
SELECT
    event_id, package_id,
    row_number() OVER (PARTITION BY package_id ORDER BY event_timestamp, event_id) AS position,
    count(*) OVER (PARTITION BY package_id) AS total_events,
    event_type, event_timestamp, location_id, city AS location_city, state AS location_state,
    driver_id, notes, e.latitude, e.longitude
FROM stg_tracking_events e
LEFT JOIN stg_locations USING (location_id)
