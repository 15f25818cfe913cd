-- The deliveries credited to each delivery driver.
SELECT
    driver_id, full_name, home_facility_id,
    count(package_id) AS deliveries, count(*) FILTER (days_late > 0) AS late_deliveries,
    avg(is_on_time::INT) AS on_time_rate,
    count(DISTINCT delivered_at::DATE) AS delivery_days, count(DISTINCT delivery_vehicle_id) AS vehicles_used,
    coalesce(sum(weight_lbs), 0) AS total_weight_lbs
FROM dim_drivers
LEFT JOIN int_deliveries_enriched ON delivery_driver_id = driver_id
GROUP BY ALL
