-- Raw packages without an id.
SELECT * FROM packages WHERE package_id IS NULL
