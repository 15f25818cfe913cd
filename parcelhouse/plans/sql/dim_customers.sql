-- Customer metrics with a key and one open validity period.
SELECT
    md5(customer_id) AS customer_key,
    * EXCLUDE (customer_created_at, pct_ground, first_order_at, last_order_at, packages_received_30d),
    customer_created_at AS valid_from, TIMESTAMPTZ '9999-12-31 00:00:00+00' AS valid_to, true AS is_current
FROM int_customer_metrics
