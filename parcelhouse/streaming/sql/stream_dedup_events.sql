-- The first published message of each event.
SELECT DISTINCT ON (event_id) * EXCLUDE (message_id, publish_time, event_date), message_id, publish_time
FROM stream_ingest_tracking_events
ORDER BY publish_time, message_id
