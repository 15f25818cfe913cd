-- Enriched deliveries with the keys of the dimension rows that they name.
SELECT
    md5(package_id) AS package_key, package_id, tracking_number,
    sender_customer_id, recipient_customer_id, origin_location_id, destination_location_id,
    (SELECT customer_key FROM dim_customers WHERE customer_id = sender_customer_id) AS sender_customer_key,
    (SELECT customer_key FROM dim_customers WHERE customer_id = recipient_customer_id) AS recipient_customer_key,
    (SELECT location_key FROM dim_locations WHERE location_id = origin_location_id) AS origin_location_key,
    (SELECT location_key FROM dim_locations WHERE location_id = destination_location_id) AS destination_location_key,
    (SELECT driver_key FROM dim_drivers WHERE driver_id = delivery_driver_id) AS driver_key,
    (SELECT date_key FROM dim_date WHERE full_date = created_date) AS ship_date_key,
    (SELECT date_key FROM dim_date WHERE full_date = actual_delivery_date) AS delivery_date_key,
    service_type, status, route_type, origin_state, destination_state, origin_region, destination_region,
    weight_lbs, volume_cubic_in, transit_days, actual_transit_hours, shipping_cost, declared_value,
    total_tracking_events, exception_count, days_late, is_on_time, signature_required, is_fragile, is_hazardous,
    created_at, created_date, estimated_delivery_date, actual_delivery_date, delivered_at,
    TIMESTAMPTZ '2024-12-31 12:00:00+00' AS _updated_at
FROM int_deliveries_enriched
