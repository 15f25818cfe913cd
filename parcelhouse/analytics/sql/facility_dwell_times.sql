-- Visits and waiting minutes per origin hub and month.
WITH arrivals AS (
    SELECT package_id, location_id, min(event_timestamp) AS arrived_at
    FROM stg_tracking_events
    WHERE event_type = 'ARRIVED_AT_ORIGIN_HUB' AND location_id IS NOT NULL
    GROUP BY ALL
), visits AS (
    SELECT *, ((
        SELECT epoch_us(min(event_timestamp)) FROM stg_tracking_events e
        WHERE e.package_id = a.package_id AND e.location_id = a.location_id
            AND event_type = 'DEPARTED_ORIGIN_HUB' AND event_timestamp >= arrived_at
    ) - epoch_us(arrived_at)) // 60000000 AS dwell
    FROM arrivals a
)
SELECT
    location_id, date_trunc('month', arrived_at)::DATE AS month, region,
    count(*) AS visits, count(*) - count(dwell) AS open_visits, avg(dwell) AS avg_dwell_minutes,
    list(dwell ORDER BY dwell NULLS LAST)[(9 * count(dwell) + 9) // 10] AS p90_dwell_minutes,
    max(dwell) AS max_dwell_minutes
FROM visits LEFT JOIN stg_locations USING (location_id)
GROUP BY ALL
