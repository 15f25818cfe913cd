-- Distinct streamed events per location and hour.
SELECT
    location_id, date_trunc('hour', event_timestamp) AS hour_start,
    count(DISTINCT event_id) AS scans,
    count(DISTINCT event_id) FILTER (event_type = 'DELIVERED') AS deliveries,
    count(DISTINCT event_id) FILTER (regexp_matches(event_type, 'EXCEPTION|DELAY')) AS exceptions
FROM streamed_scans
GROUP BY ALL
