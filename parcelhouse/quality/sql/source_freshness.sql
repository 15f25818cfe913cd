-- The age of each source's newest load against its limits.
SELECT
    table_name, last_loaded_at,
    (epoch_us(TIMESTAMPTZ '2024-12-31 12:00:00+00') - epoch_us(last_loaded_at)) / 3600000000 AS age_hours,
    warn::BIGINT AS warn_after_hours, fail::BIGINT AS error_after_hours,
    if(age_hours IS NULL OR age_hours > fail, 'error', if(age_hours > warn, 'warn', 'pass')) AS status
FROM (
    SELECT 'packages', max(_loaded_at), 12, 24 FROM packages
    UNION ALL SELECT 'tracking_events', max(_loaded_at), 2, 6 FROM tracking_events
    UNION ALL SELECT 'customers', max(_loaded_at), 24, 48 FROM customers
    UNION ALL SELECT 'locations', max(_loaded_at), 24, 48 FROM locations
) AS sources (table_name, last_loaded_at, warn, fail)
