-- Per package, date-based transit hours and its route's last seven days.
WITH timed AS (
    SELECT
        *, (epoch_us(coalesce(actual_delivery_date, DATE '2024-12-31')) - epoch_us(created_at)) // 3600000000 AS hours
    FROM int_deliveries_enriched
), last_week AS (
    SELECT origin_region, destination_region, service_type, avg(hours) AS mean, stddev_samp(hours) AS std, count(*) AS n
    FROM timed
    WHERE created_at >= '2024-12-24 12:00:00+00'
    GROUP BY ALL
)
SELECT
    package_id, weight_lbs, volume_cubic_in, service_type,
    origin_state, origin_region, destination_state, destination_region,
    dayofweek(created_date) + 1 AS day_of_week, isodow(created_date) > 5 AS is_weekend,
    month(created_date) AS month, month(created_date) > 10 AS is_peak_season,
    coalesce(mean, 48) AS route_avg_transit_hours_7d, coalesce(std, 12) AS route_std_transit_hours_7d,
    coalesce(n, 0) AS route_volume_7d, hours AS actual_transit_hours,
    TIMESTAMPTZ '2024-12-31 12:00:00+00' AS _computed_at
FROM timed
LEFT JOIN last_week USING (origin_region, destination_region, service_type)
