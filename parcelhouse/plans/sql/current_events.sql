-- The newest load of each event.
SELECT DISTINCT ON (event_id) *
FROM tracking_events
WHERE event_id IS NOT NULL
ORDER BY _loaded_at DESC, COLUMNS(*) DESC NULLS LAST
