-- The latest streamed scan of each package.
SELECT DISTINCT ON (package_id)
    package_id, event_id, event_type, event_timestamp, location_id,
    min(event_timestamp) OVER package AS first_event_at,
    max(event_timestamp) FILTER (event_type = 'DELIVERED') OVER package AS delivered_at,
    max(publish_time) OVER package AS last_published_at
FROM streamed_scans
WINDOW package AS (PARTITION BY package_id)
ORDER BY event_timestamp DESC, event_id DESC, message_id DESC
