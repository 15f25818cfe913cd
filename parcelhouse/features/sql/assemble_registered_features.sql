-- The ten registered features, with their defaults, for the packages in the landed scan files.
SELECT
    package_id,
    coalesce(p.weight_lbs, 5) AS package_weight_lbs,
    coalesce(is_weekend, false) AS is_weekend,
    coalesce(is_peak_season, false) AS is_peak_season,
    coalesce(total_packages_30d, 0) AS customer_total_packages_30d,
    coalesce(total_spend_30d, 0) AS customer_total_spend_30d,
    coalesce(churn_risk_score, 0.5) AS customer_churn_risk,
    coalesce(customer_value_score, 1) AS customer_value_score,
    coalesce(customer_segment, 'new') AS customer_segment,
    coalesce(avg_transit_hours, 48) AS route_avg_transit_hours,
    coalesce(on_time_rate, 0.85) AS route_on_time_rate
FROM (SELECT DISTINCT package_id FROM event_drops WHERE package_id IS NOT NULL)
LEFT JOIN ftr_delivery_predictions p USING (package_id)
LEFT JOIN route_figures USING (origin_region, destination_region, service_type)
LEFT JOIN stg_packages USING (package_id)
LEFT JOIN ftr_customer_segments ON customer_id = sender_customer_id
