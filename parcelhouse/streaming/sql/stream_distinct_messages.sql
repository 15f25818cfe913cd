-- Each valid message once.
SELECT DISTINCT * FROM stream_ingest_tracking_events
