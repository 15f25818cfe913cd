-- Per package, its own, calendar and route features; each window falls back on all history, then on a constant.
WITH routes AS (
    SELECT
        origin_region, destination_region, service_type,
        avg(hours) AS avg_all, stddev_samp(hours) AS std_all, avg(on_time) AS rate_all,
        avg(hours) FILTER (in_7d) AS avg_7d, stddev_samp(hours) FILTER (in_7d) AS std_7d,
        avg(on_time) FILTER (in_7d) AS rate_7d, count(*) FILTER (in_7d) AS volume_7d,
        avg(hours) FILTER (in_30d) AS avg_30d, avg(on_time) FILTER (in_30d) AS rate_30d,
        count(*) FILTER (in_30d) AS volume_30d
    FROM (
        SELECT
            *, actual_transit_hours AS hours, is_on_time::INT AS on_time,
            created_at >= '2024-12-24 12:00:00+00' AS in_7d, created_at >= '2024-12-01 12:00:00+00' AS in_30d
        FROM int_deliveries_enriched
    )
    WHERE hours IS NOT NULL
    GROUP BY ALL
)
SELECT
    package_id, created_date, weight_lbs, volume_cubic_in, service_type, signature_required, is_fragile, is_hazardous,
    origin_state, origin_region, destination_state, destination_region, route_type,
    day_of_week, is_weekend, is_holiday, month, (month > 10) IS true AS is_peak_season,
    coalesce(avg_all, 48) AS route_avg_transit_hours_all,
    coalesce(std_all, 12) AS route_std_transit_hours_all,
    coalesce(rate_all, 0.85) AS route_on_time_rate_all,
    coalesce(avg_7d, route_avg_transit_hours_all) AS route_avg_transit_hours_7d,
    coalesce(std_7d, route_std_transit_hours_all) AS route_std_transit_hours_7d,
    coalesce(rate_7d, route_on_time_rate_all) AS route_on_time_rate_7d,
    coalesce(volume_7d, 0) AS route_volume_7d,
    coalesce(avg_30d, route_avg_transit_hours_all) AS route_avg_transit_hours_30d,
    coalesce(rate_30d, route_on_time_rate_all) AS route_on_time_rate_30d,
    coalesce(volume_30d, 0) AS route_volume_30d,
    actual_transit_hours, is_on_time, TIMESTAMPTZ '2024-12-31 12:00:00+00' AS _computed_at
FROM int_deliveries_enriched
LEFT JOIN routes USING (origin_region, destination_region, service_type)
LEFT JOIN dim_date ON full_date = created_date
