-- Equal-width bins of both measures, empty ones included.
WITH ranges AS (
    SELECT
        measure, if(measure = 'weight_lbs', 50, 30) AS bins,
        min(value) - if(min(value) = max(value), 0.5, 0) AS low,
        max(value) + if(min(value) = max(value), 0.5, 0) AS high
    FROM measure_values
    GROUP BY measure
), filled AS (
    SELECT measure, least(floor((value - low) * bins / (high - low)), bins - 1)::BIGINT AS bin, count(*) AS n
    FROM measure_values JOIN ranges USING (measure)
    GROUP BY ALL
)
SELECT
    measure, bin, low + bin * (high - low) / bins AS bin_start, low + (bin + 1) * (high - low) / bins AS bin_end,
    coalesce(n, 0) AS value_count
FROM (SELECT *, unnest(range(bins)) AS bin FROM ranges)
LEFT JOIN filled USING (measure, bin)
