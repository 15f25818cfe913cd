-- The labelled packages of January to November 2024.
SELECT * EXCLUDE (created_date)
FROM served_package_features
WHERE created_date BETWEEN '2024-01-01' AND '2024-11-30' AND actual_transit_hours IS NOT NULL
