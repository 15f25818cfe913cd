-- Current packages with defaults, cleaned codes, the on-time flag and transit days.
SELECT
    package_id, tracking_number, sender_customer_id, recipient_customer_id,
    origin_location_id, destination_location_id,
    coalesce(weight_lbs, 0) AS weight_lbs,
    coalesce(length_in, 0) AS length_in,
    coalesce(width_in, 0) AS width_in,
    coalesce(height_in, 0) AS height_in,
    coalesce(volume_cubic_in, p.length_in * p.width_in * p.height_in, 0) AS volume_cubic_in,
    upper(regexp_replace(service_type, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS service_type,
    lower(regexp_replace(status, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS status,
    created_at,
    created_at::DATE AS created_date,
    estimated_delivery_date,
    actual_delivery_date,
    actual_delivery_date <= estimated_delivery_date AS is_on_time,
    coalesce(actual_delivery_date, DATE '2024-12-31') - created_at::DATE AS transit_days,
    coalesce(shipping_cost, 0) AS shipping_cost,
    declared_value,
    coalesce(signature_required, false) AS signature_required,
    coalesce(is_fragile, false) AS is_fragile,
    coalesce(is_hazardous, false) AS is_hazardous,
    special_instructions,
    _loaded_at
FROM current_packages p
