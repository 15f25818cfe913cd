-- Current vehicles with a lower-cased status.
SELECT * REPLACE (lower(status) AS status)
FROM (SELECT DISTINCT ON (vehicle_id) * FROM vehicles ORDER BY _loaded_at DESC, COLUMNS(*) DESC NULLS LAST)
