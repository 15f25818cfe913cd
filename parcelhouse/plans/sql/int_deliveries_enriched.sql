-- Each package with its endpoints, its scan summary and its latest delivery scan.
WITH scans AS (
    SELECT
        package_id, count(*) AS scans, count(*) FILTER (regexp_matches(event_type, 'EXCEPTION|DELAY')) AS exceptions,
        min(event_timestamp) AS first_event_at, max(event_timestamp) AS last_event_at
    FROM stg_tracking_events
    GROUP BY ALL
), handover AS (
    SELECT DISTINCT ON (package_id) * FROM stg_tracking_events
    WHERE event_type = 'DELIVERED'
    ORDER BY event_timestamp DESC, event_id DESC
)
SELECT
    package_id, tracking_number, sender_customer_id, recipient_customer_id, origin_location_id, destination_location_id,
    here.city AS origin_city, here.state AS origin_state, here.region AS origin_region,
    there.city AS destination_city, there.state AS destination_state, there.region AS destination_region,
    weight_lbs, volume_cubic_in, service_type, status, is_on_time,
    created_at, created_date, estimated_delivery_date, actual_delivery_date, transit_days,
    shipping_cost, declared_value, signature_required, is_fragile, is_hazardous,
    coalesce(scans.scans, 0) AS total_tracking_events,
    coalesce(exceptions, 0) AS exception_count,
    first_event_at, last_event_at,
    event_timestamp AS delivered_at, driver_id AS delivery_driver_id, vehicle_id AS delivery_vehicle_id,
    actual_delivery_date - estimated_delivery_date AS days_late,
    (epoch_us(coalesce(event_timestamp, last_event_at)) - epoch_us(created_at)) // 3600000000 AS actual_transit_hours,
    if(here.region = there.region, 'local', if(here.state = there.state, 'intrastate', 'interstate')) AS route_type
FROM stg_packages
LEFT JOIN scans USING (package_id)
LEFT JOIN handover USING (package_id)
LEFT JOIN stg_locations here ON here.location_id = origin_location_id
LEFT JOIN stg_locations there ON there.location_id = destination_location_id
