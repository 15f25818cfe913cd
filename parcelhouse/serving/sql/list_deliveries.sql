-- Matches 21 to 120 of the example filter.
SELECT *, row_number() OVER (ORDER BY created_at DESC, package_id) AS position, count(*) OVER () AS total_matches
FROM served_deliveries
WHERE status = 'delivered' AND service_type = 'GROUND' AND created_at::DATE BETWEEN '2024-01-01' AND '2024-12-15'
QUALIFY position BETWEEN 21 AND 120
