-- The figures of route performance that are exact: all but the percentiles and the mean cost and weight.
-- Ratios are scaled before they are divided, so that an exact half is rounded as one.
SELECT
    origin_region, destination_region, service_type, origin_region || ' → ' || destination_region AS route_name,
    count(*) AS total_packages,
    count(*) FILTER (created_at >= '2024-12-24 12:00:00+00') AS packages_7d,
    count(*) FILTER (created_at >= '2024-12-01 12:00:00+00') AS packages_30d,
    count(*) FILTER (created_at >= '2024-10-02 12:00:00+00') AS packages_90d,
    round(100 * sum(actual_transit_hours) / count(*)) / 100 AS avg_transit_hours,
    round(stddev_samp(actual_transit_hours), 2) AS std_transit_hours,
    min(actual_transit_hours)::DOUBLE AS min_transit_hours,
    max(actual_transit_hours)::DOUBLE AS max_transit_hours,
    count(*) FILTER (is_on_time) AS on_time_count,
    count(*) FILTER (NOT is_on_time) AS late_count,
    count(is_on_time) AS delivered_count,
    round(10000 * on_time_count / nullif(delivered_count, 0)) / 10000 AS on_time_rate,
    sum(exception_count)::BIGINT AS total_exceptions,
    round(10000 * total_exceptions / total_packages) / 10000 AS avg_exceptions_per_package,
    avg_exceptions_per_package AS exception_rate,
    round(sum(shipping_cost), 2) AS total_revenue,
    round(sum(weight_lbs), 2) AS total_weight_lbs,
    CASE
        WHEN avg(is_on_time::INT) >= 0.95 THEN 'excellent'
        WHEN avg(is_on_time::INT) >= 0.9 THEN 'good'
        WHEN avg(is_on_time::INT) >= 0.8 THEN 'average'
        ELSE 'needs_improvement'
    END AS performance_tier
FROM int_deliveries_enriched
WHERE actual_transit_hours IS NOT NULL
GROUP BY origin_region, destination_region, service_type
