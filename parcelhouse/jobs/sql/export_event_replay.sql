-- All current scans, numbered in time order.
SELECT
    row_number() OVER (ORDER BY event_timestamp, event_id) AS replay_position,
    event_id, package_id, location_id, event_type, event_timestamp
FROM stg_tracking_events
