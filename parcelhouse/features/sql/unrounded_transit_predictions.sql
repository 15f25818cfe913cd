-- The rule-based prediction for open packages, before it is rounded.
WITH history AS (
    SELECT
        origin_region, destination_region, service_type,
        count(*) AS n, avg(actual_transit_hours) AS mean, stddev_samp(actual_transit_hours) AS history_std_hours
    FROM int_deliveries_enriched
    WHERE actual_transit_hours IS NOT NULL
    GROUP BY ALL
)
SELECT
    package_id, origin_region, destination_region, service_type,
    coalesce(n, 0) AS history_packages, coalesce(mean, 48) AS base_hours, history_std_hours,
    base_hours * if(isodow(created_date) > 5, 1.1, 1) * if(month(created_date) > 10, 1.2, 1)
        * if(weight_lbs > 50, 1.05, 1) AS predicted_transit_hours
FROM int_deliveries_enriched
LEFT JOIN history USING (origin_region, destination_region, service_type)
WHERE status NOT IN ('delivered', 'returned', 'lost')
