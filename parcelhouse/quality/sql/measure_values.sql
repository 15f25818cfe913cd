-- Every finite package weight, and the number of scan rows of every package.
SELECT 'weight_lbs' AS measure, weight_lbs AS value FROM packages WHERE isfinite(weight_lbs)
UNION ALL
SELECT 'events_per_package', count(*) FROM tracking_events GROUP BY package_id
