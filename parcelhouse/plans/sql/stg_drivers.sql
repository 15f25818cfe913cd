-- Current delivery drivers with a lower-cased status.
SELECT * REPLACE (lower(status) AS status) FROM current_drivers
