-- Staged locations with a key and a facility flag.
SELECT
    md5(location_id) AS location_key, * EXCLUDE (_loaded_at),
    location_type IN ('hub', 'distribution_center') AS is_facility
FROM stg_locations
