-- The example package.
SELECT * FROM served_deliveries WHERE package_id = 'PKG000000000042'
