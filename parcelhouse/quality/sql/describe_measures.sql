-- Moments and interpolated quartiles of both measures.
SELECT
    measure, count(value) AS value_count, avg(value) AS mean_value, stddev_samp(value) AS std_value,
    min(value) AS min_value,
    quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75,
    max(value) AS max_value
FROM (VALUES ('weight_lbs'), ('events_per_package')) AS measures (measure)
LEFT JOIN measure_values USING (measure)
GROUP BY ALL
