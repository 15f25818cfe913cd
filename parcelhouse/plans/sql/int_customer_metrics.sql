-- What each customer has sent and received.
WITH received AS (
    SELECT
        recipient_customer_id, count(*) AS ever,
        count(*) FILTER (created_at >= '2024-12-01 12:00:00+00') AS lately
    FROM stg_packages
    WHERE status = 'delivered'
    GROUP BY ALL
)
SELECT
    customer_id, customer_type, name, tier, is_active, c.created_at AS customer_created_at,
    count(package_id) AS lifetime_packages_sent,
    coalesce(sum(shipping_cost), 0) AS lifetime_spend,
    coalesce(avg(shipping_cost), 0) AS avg_order_value,
    count(*) FILTER (p.created_at >= '2024-12-01 12:00:00+00') AS packages_sent_30d,
    coalesce(sum(shipping_cost) FILTER (p.created_at >= '2024-12-01 12:00:00+00'), 0) AS spend_30d,
    count(*) FILTER (p.created_at >= '2024-10-02 12:00:00+00') AS packages_sent_90d,
    coalesce(sum(shipping_cost) FILTER (p.created_at >= '2024-10-02 12:00:00+00'), 0) AS spend_90d,
    count(*) FILTER (service_type = 'EXPRESS') / count(*) AS pct_express,
    count(*) FILTER (service_type = 'NEXT_DAY') / count(*) AS pct_next_day,
    count(*) FILTER (service_type = 'GROUND') / count(*) AS pct_ground,
    avg(is_on_time::INT) AS on_time_rate,
    min(p.created_at) AS first_order_at,
    max(p.created_at) AS last_order_at,
    coalesce(max(ever), 0) AS lifetime_packages_received,
    coalesce(max(lately), 0) AS packages_received_30d,
    DATE '2024-12-31' - max(p.created_date) AS days_since_last_order,
    (max(p.created_date) - min(p.created_date)) / nullif(count(*) - 1, 0) AS avg_days_between_orders
FROM stg_customers c
LEFT JOIN stg_packages p ON sender_customer_id = customer_id
LEFT JOIN received ON received.recipient_customer_id = customer_id
GROUP BY ALL
