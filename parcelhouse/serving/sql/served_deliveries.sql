-- The columns that lookups and pages show of a delivery.
SELECT
    package_id, tracking_number, sender_customer_id, recipient_customer_id, origin_location_id, destination_location_id,
    origin_state, destination_state, service_type, status, weight_lbs, volume_cubic_in, shipping_cost,
    created_at, estimated_delivery_date, actual_delivery_date, is_on_time, transit_days
FROM int_deliveries_enriched
