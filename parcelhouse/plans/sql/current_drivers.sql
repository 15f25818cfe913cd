-- The newest load of each delivery driver.
SELECT DISTINCT ON (driver_id) *
FROM drivers
WHERE driver_id IS NOT NULL
ORDER BY _loaded_at DESC, COLUMNS(*) DESC NULLS LAST
