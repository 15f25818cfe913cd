-- The valid messages with a cleaned event type.
SELECT * REPLACE (upper(regexp_replace(event_type, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS event_type)
FROM stream_ingest_tracking_events
