-- The delivery facts by service and status, for tables into which the day's files have been loaded.
SELECT
    facts.service_type, facts.status, count(*) AS packages,
    count(*) FILTER (_loaded_at = '2024-12-31 12:00:00+00') AS landed_packages,
    sum(total_tracking_events)::BIGINT AS tracking_events, sum(exception_count)::BIGINT AS exceptions,
    sum(facts.shipping_cost) AS revenue, avg(actual_transit_hours) AS avg_transit_hours
FROM int_deliveries_enriched facts
JOIN current_packages USING (package_id)
GROUP BY ALL
