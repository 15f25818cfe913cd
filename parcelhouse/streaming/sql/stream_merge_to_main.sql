-- The newest row of each event among the stored and the streamed ones.
SELECT DISTINCT ON (event_id) *
FROM (
    SELECT * FROM tracking_events
    UNION ALL
    SELECT * EXCLUDE (message_id, publish_time, event_date), publish_time FROM stream_ingest_tracking_events
)
ORDER BY _loaded_at DESC, COLUMNS(*) DESC NULLS LAST
