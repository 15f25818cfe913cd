-- The validation row of the event load.
SELECT
    (SELECT count(*) FROM loaded_events) AS stored_rows,
    (SELECT count(*) FROM landed_events WHERE problems = []) AS appended_rows,
    (SELECT count(*) FROM landed_events WHERE problems <> []) AS rejected_rows,
    count(*) AS total_events, count(DISTINCT package_id) AS unique_packages,
    min(event_timestamp) AS earliest_event, max(event_timestamp) AS latest_event
FROM loaded_events
WHERE event_timestamp::DATE = '2024-12-31'
