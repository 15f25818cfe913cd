-- Customer metrics with the preferred service, value score, churn risk and segment.
SELECT
    customer_id, customer_type, tier,
    packages_sent_30d AS total_packages_30d, packages_sent_90d AS total_packages_90d,
    lifetime_packages_sent AS total_packages_all_time,
    spend_30d AS total_spend_30d, spend_90d AS total_spend_90d, lifetime_spend AS total_spend_all_time, avg_order_value,
    pct_express AS pct_express_shipments, pct_next_day AS pct_next_day_shipments, pct_ground AS pct_ground_shipments,
    on_time_rate AS pct_on_time_deliveries, avg_days_between_orders, days_since_last_order,
    if(pct_next_day >= 0.5, 'premium', if(pct_express >= 0.3, 'express_preferred', 'standard'))
        AS preferred_service_tier,
    (
        3 + len([bound FOR bound IN [7, 30, 90, 180] IF idle <= bound])
        + len([bound FOR bound IN [3, 10, 20, 50] IF packages_sent_90d >= bound])
        + len([bound FOR bound IN [100, 500, 1000, 5000] IF recent >= bound])
    ) / 3 AS customer_value_score,
    CASE
        WHEN idle <= 30 THEN 0.05 WHEN idle <= 60 THEN 0.2 WHEN idle <= 90 THEN 0.4
        WHEN idle <= 180 THEN 0.6 WHEN idle > 180 THEN 0.85 ELSE 0.9
    END::DOUBLE AS churn_risk_score,
    CASE
        WHEN lifetime >= 10000 AND packages_sent_90d >= 20 THEN 'champion'
        WHEN lifetime >= 5000 AND idle <= 30 THEN 'loyal'
        WHEN recent >= 1000 THEN 'potential_loyalist'
        WHEN idle <= 30 THEN 'recent'
        WHEN idle > 90 AND lifetime >= 1000 THEN 'at_risk'
        WHEN idle > 180 THEN 'lost'
        ELSE if(lifetime_packages_sent > 1, 'regular', 'new')
    END AS customer_segment,
    TIMESTAMPTZ '2024-12-31 12:00:00+00' AS _computed_at
FROM (
    SELECT *, days_since_last_order AS idle, round(spend_90d, 2) AS recent, round(lifetime_spend, 2) AS lifetime
    FROM int_customer_metrics
)
