-- Per sender, figures over calendar-day windows with a three-level score.
SELECT
    sender_customer_id AS customer_id,
    count(*) FILTER (age <= 30) AS total_packages_30d,
    count(*) FILTER (age <= 90) AS total_packages_90d,
    count(*) FILTER (age <= 365) AS total_packages_365d,
    sum(if(age <= 30, shipping_cost, 0)) AS total_spend_30d,
    sum(if(age <= 90, shipping_cost, 0)) AS total_spend_90d,
    avg(shipping_cost) AS avg_order_value,
    avg((service_type = 'EXPRESS')::INT) AS pct_express_shipments,
    avg((service_type = 'NEXT_DAY')::INT) AS pct_next_day_shipments,
    (max(age) - min(age)) / greatest(count(*) - 1, 1) AS avg_days_between_orders,
    min(age) AS days_since_last_order,
    (
        3 + (min(age) <= 30)::INT + (min(age) <= 90)::INT
        + (total_packages_365d >= 10)::INT + (total_packages_365d >= 50)::INT
        + (round(total_spend_90d, 2) >= 200)::INT + (round(total_spend_90d, 2) >= 1000)::INT
    ) / 3 AS customer_value_score,
    if(min(age) <= 60, 0.1, if(min(age) <= 90, 0.3, if(min(age) <= 180, 0.5, 0.8)))::DOUBLE AS churn_risk_score,
    TIMESTAMPTZ '2024-12-31 12:00:00+00' AS _computed_at
FROM (SELECT *, DATE '2024-12-31' - created_date AS age FROM stg_packages)
GROUP BY sender_customer_id
