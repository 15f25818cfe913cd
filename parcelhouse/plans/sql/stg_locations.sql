-- Current locations with cleaned codes.
WITH newest AS (
    SELECT DISTINCT ON (location_id) * FROM locations ORDER BY _loaded_at DESC, COLUMNS(*) DESC NULLS LAST
), trimmed AS (
    SELECT
        location_id, latitude, longitude, timezone, is_active, _loaded_at,
        regexp_replace(
            COLUMNS('^(location_type|name|address|city|state|zip_code|country|region)$'), '^[\s\pZ]+|[\s\pZ]+$', '', 'g'
        )
    FROM newest
)
SELECT
    location_id, lower(location_type) AS location_type, name, address, city, upper(state) AS state, zip_code,
    coalesce(upper(country), 'US') AS country, latitude, longitude, timezone, lower(region) AS region,
    is_active IS NOT false AS is_active, _loaded_at
FROM trimmed
