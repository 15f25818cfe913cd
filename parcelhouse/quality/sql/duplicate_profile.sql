-- Rows beyond the first of each id, null being one id.
SELECT *, total_rows - distinct_keys AS duplicate_rows
FROM (
    SELECT 'packages', count(*), count(DISTINCT [package_id]) FROM packages
    UNION ALL SELECT 'tracking_events', count(*), count(DISTINCT [event_id]) FROM tracking_events
    UNION ALL SELECT 'customers', count(*), count(DISTINCT [customer_id]) FROM customers
) AS counted (table_name, total_rows, distinct_keys)
