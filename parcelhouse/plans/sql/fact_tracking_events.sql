-- Staged scans with the keys of the dimension rows that they name.
SELECT
    md5(event_id) AS event_key, event_id, package_id, location_id, driver_id, location_key, driver_key,
    date_key AS event_date_key, event_type, event_timestamp, event_date, event_hour,
    state AS location_state, region AS location_region, hours_since_last_event, e.latitude, e.longitude, notes,
    TIMESTAMPTZ '2024-12-31 12:00:00+00' AS _updated_at
FROM stg_tracking_events e
LEFT JOIN dim_locations USING (location_id)
LEFT JOIN dim_drivers USING (driver_id)
LEFT JOIN dim_date ON full_date = event_date
