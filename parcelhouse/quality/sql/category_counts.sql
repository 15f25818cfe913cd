-- The frequency and share of each category value as loaded.
SELECT
    table_name, column_name, value, count(*) AS row_count,
    count(*) / sum(count(*)) OVER (PARTITION BY table_name, column_name) AS share
FROM (
    SELECT 'packages', 'service_type', service_type FROM packages
    UNION ALL SELECT 'packages', 'status', status FROM packages
    UNION ALL SELECT 'customers', 'customer_type', customer_type FROM customers
    UNION ALL SELECT 'customers', 'tier', tier FROM customers
    UNION ALL SELECT 'tracking_events', 'event_type', event_type FROM tracking_events
    UNION ALL SELECT 'locations', 'location_type', location_type FROM locations
) AS categories (table_name, column_name, value)
WHERE value IS NOT NULL
GROUP BY table_name, column_name, value
