-- Current delivery drivers with a key, a full name and an active flag.
SELECT
    md5(driver_id) AS driver_key, driver_id, first_name || ' ' || last_name AS full_name,
    * EXCLUDE (driver_id, _loaded_at) REPLACE (lower(status) AS status),
    d.status IS NOT DISTINCT FROM 'active' AS is_active
FROM current_drivers d
