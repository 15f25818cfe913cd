-- Each event's last valid message against its current loaded row.
WITH streamed AS (
    SELECT DISTINCT ON (event_id) * FROM stream_ingest_tracking_events ORDER BY publish_time DESC, message_id DESC
), compared AS (
    SELECT
        event_id, coalesce(l.package_id, s.package_id) AS package_id, publish_time, _loaded_at,
        concat_ws(
            ',',
            if(s.package_id IS DISTINCT FROM l.package_id, 'package_id', NULL),
            if(s.location_id IS DISTINCT FROM l.location_id, 'location_id', NULL),
            if(s.event_type IS DISTINCT FROM l.event_type, 'event_type', NULL),
            if(s.event_timestamp IS DISTINCT FROM l.event_timestamp, 'event_timestamp', NULL),
            if(s.driver_id IS DISTINCT FROM l.driver_id, 'driver_id', NULL),
            if(s.vehicle_id IS DISTINCT FROM l.vehicle_id, 'vehicle_id', NULL),
            if(s.notes IS DISTINCT FROM l.notes, 'notes', NULL),
            if(s.latitude IS DISTINCT FROM l.latitude, 'latitude', NULL),
            if(s.longitude IS DISTINCT FROM l.longitude, 'longitude', NULL)
        ) AS differences
    FROM streamed s
    FULL JOIN current_events l USING (event_id)
)
SELECT
    event_id, package_id,
    CASE
        WHEN _loaded_at IS NULL THEN 'stream_only'
        WHEN publish_time IS NULL AND _loaded_at >= stream_began THEN 'load_only'
        WHEN publish_time IS NOT NULL AND differences <> '' THEN 'different'
    END AS finding,
    if(finding = 'different', differences, NULL) AS differing_columns,
    publish_time, _loaded_at
FROM compared, (SELECT min(publish_time) AS stream_began FROM tracking_messages)
WHERE finding IS NOT NULL
