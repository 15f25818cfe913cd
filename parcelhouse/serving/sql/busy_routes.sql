-- Routes with at least 100 packages, busiest first.
SELECT
    origin_region, destination_region, service_type, total_packages, packages_30d, avg_transit_hours,
    on_time_rate, exception_rate, performance_tier,
    row_number() OVER (
        ORDER BY total_packages DESC, origin_region NULLS FIRST, destination_region NULLS FIRST, service_type
    ) AS position
FROM route_figures
WHERE total_packages >= 100
