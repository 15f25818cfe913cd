-- The rows and days that each published table must have; every key must be distinct and not null.
SELECT
    table_name, if(table_name LIKE 'ftr%', 'features', 'warehouse') AS layer,
    row_count, row_count AS distinct_keys, 0::BIGINT AS null_keys, stored_days
FROM (
    SELECT 'dim_customers', count(DISTINCT customer_id), NULL FROM customers
    UNION ALL SELECT 'dim_locations', count(DISTINCT location_id), NULL FROM locations
    UNION ALL SELECT 'dim_drivers', count(DISTINCT driver_id), NULL FROM drivers
    UNION ALL SELECT 'dim_date', count(*), NULL FROM dim_date
    UNION ALL SELECT 'fact_deliveries', count(*), count(DISTINCT created_date) FROM stg_packages
    UNION ALL SELECT 'fact_tracking_events', count(*), count(DISTINCT event_date) FROM stg_tracking_events
    UNION ALL SELECT 'ftr_delivery_predictions', count(*), count(DISTINCT created_date) FROM stg_packages
    UNION ALL SELECT 'ftr_customer_segments', count(DISTINCT customer_id), NULL FROM customers
    UNION ALL SELECT 'ftr_route_performance', count(*), NULL FROM route_figures
) AS counted (table_name, row_count, stored_days)
