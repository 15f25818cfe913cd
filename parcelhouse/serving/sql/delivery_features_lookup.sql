-- The example package.
SELECT * EXCLUDE (is_on_time, created_date) FROM served_package_features WHERE package_id = 'PKG000000000042'
