-- The features that lookups show of a customer.
SELECT
    customer_id, customer_type, tier, total_packages_30d, total_packages_90d, total_spend_30d, total_spend_90d,
    avg_order_value, pct_express_shipments, days_since_last_order, customer_value_score, churn_risk_score,
    customer_segment
FROM ftr_customer_segments
