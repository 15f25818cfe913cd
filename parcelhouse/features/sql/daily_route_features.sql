-- Per route, figures from package dates and statuses.
SELECT
    origin_region, destination_region, service_type,
    count(*) AS total_packages,
    count(*) FILTER (created_date >= '2024-12-24') AS packages_7d,
    count(*) FILTER (created_date >= '2024-12-01') AS packages_30d,
    avg((epoch_us(actual_delivery_date) - epoch_us(created_at)) // 3600000000) AS avg_transit_hours,
    avg(is_on_time::INT) AS on_time_rate,
    avg(shipping_cost) AS avg_shipping_cost,
    sum(shipping_cost) AS total_revenue,
    avg((status = 'exception')::INT) AS exception_rate,
    TIMESTAMPTZ '2024-12-31 12:00:00+00' AS _computed_at
FROM int_deliveries_enriched
GROUP BY ALL
