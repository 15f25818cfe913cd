-- Headline figures of the packages created in 2024.
SELECT
    count(*) AS total_packages,
    count(*) FILTER (status = 'delivered') AS delivered_count,
    count(*) FILTER (status = 'in_transit') AS in_transit_count,
    avg(is_on_time::INT) AS on_time_rate, avg(transit_days) AS avg_transit_days,
    sum(shipping_cost) AS total_revenue, avg(weight_lbs) AS avg_weight_lbs
FROM stg_packages
WHERE year(created_date) = 2024
