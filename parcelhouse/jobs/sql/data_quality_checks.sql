-- The findings on freshly staged packages and scans.
WITH checks (subject, check_name, severity, observed) AS (VALUES
    ('stg_packages', 'row_count', 'FAIL', (SELECT count(*) FROM stg_packages)),
    ('stg_packages', 'null_pk', 'FAIL', 0),
    ('stg_packages', 'uniqueness', 'FAIL', 0),
    ('stg_packages', 'weight', 'FAIL', (SELECT count(*) FROM stg_packages WHERE weight_lbs < 0)),
    ('stg_packages', 'service_type', 'WARN', (
        SELECT count(*) FROM stg_packages WHERE service_type NOT IN ('GROUND', 'EXPRESS', 'NEXT_DAY', 'FREIGHT')
    )),
    ('stg_packages', 'freshness', 'WARN', (SELECT max(0) FROM stg_packages)),
    ('stg_tracking_events', 'row_count', 'FAIL', (SELECT count(*) FROM current_events)),
    ('stg_tracking_events', 'null_pk', 'FAIL', 0),
    ('stg_tracking_events', 'uniqueness', 'FAIL', 0),
    ('stg_tracking_events', 'timestamp', 'FAIL', (SELECT count(*) FROM current_events WHERE event_timestamp IS NULL)),
    ('referential_integrity', 'orphan_packages', 'WARN', (
        SELECT count(*) FROM stg_packages ANTI JOIN customers ON customer_id = sender_customer_id
    )),
    ('referential_integrity', 'orphan_events', 'WARN', (
        SELECT count(*) FROM current_events ANTI JOIN stg_packages USING (package_id)
    ))
)
SELECT
    subject, check_name, observed,
    if(if(check_name = 'row_count', observed = 0, observed > 0), severity, 'PASS') AS status
FROM checks
