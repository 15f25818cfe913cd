-- Busy routes that are on time less than 80 % of the time, worst first.
SELECT
    origin_region, destination_region, service_type, total_packages, on_time_rate, exception_rate,
    avg_transit_hours, performance_tier,
    row_number() OVER (
        ORDER BY on_time_rate, origin_region NULLS FIRST, destination_region NULLS FIRST, service_type
    ) AS position
FROM busy_routes
WHERE on_time_rate < 0.8
