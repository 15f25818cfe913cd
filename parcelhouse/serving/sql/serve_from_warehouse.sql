-- What the facts and feature tables say about each landed package id.
SELECT
    package_id, d.package_key IS NOT NULL AS delivery_found,
    d.status, d.service_type, d.sender_customer_id, d.estimated_delivery_date,
    coalesce(total_events, 0) AS total_events,
    event_id AS latest_event_id, event_type AS latest_event_type, event_timestamp AS latest_event_at,
    location_city AS latest_city, location_state AS latest_state,
    route_avg_transit_hours_7d, customer_segment, churn_risk_score, performance_tier
FROM (SELECT DISTINCT package_id FROM package_drops WHERE package_id IS NOT NULL)
LEFT JOIN fact_deliveries d USING (package_id)
LEFT JOIN (SELECT * FROM tracking_history WHERE position = total_events) USING (package_id)
LEFT JOIN ftr_delivery_predictions USING (package_id)
LEFT JOIN ftr_customer_segments ON customer_id = d.sender_customer_id
LEFT JOIN route_figures r
    ON r.origin_region = d.origin_region AND r.destination_region = d.destination_region
    AND r.service_type = d.service_type
