-- The features that lookups and training sets draw on.
SELECT
    package_id, weight_lbs, volume_cubic_in, service_type, origin_region, destination_region,
    day_of_week, is_weekend, is_holiday, is_peak_season,
    route_avg_transit_hours_7d, route_avg_transit_hours_30d, route_on_time_rate_7d, actual_transit_hours,
    is_on_time, created_date
FROM ftr_delivery_predictions
