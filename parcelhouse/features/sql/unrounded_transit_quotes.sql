-- The quote for each valid landed package row, before it is rounded.
WITH history AS (
    SELECT origin_region, destination_region, service_type, count(*) AS n, avg(actual_transit_hours) AS mean
    FROM int_deliveries_enriched
    WHERE actual_transit_hours IS NOT NULL
    GROUP BY ALL
), requests AS (
    SELECT
        file_name, package_id, weight_lbs,
        upper(regexp_replace(service_type, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS service_type,
        o.region AS origin_region, d.region AS destination_region,
        isodow(created_at) > 5 AS is_weekend, month(created_at) > 10 AS is_peak_season
    FROM landed_packages
    LEFT JOIN stg_locations o ON o.location_id = origin_location_id
    LEFT JOIN stg_locations d ON d.location_id = destination_location_id
    WHERE problems = []
)
SELECT
    requests.*, coalesce(n, 0) AS history_packages,
    coalesce(nullif(mean, 0), 48) * if(is_weekend, 1.1, 1) * if(is_peak_season, 1.2, 1)
        * if(weight_lbs > 50, 1.05, 1) AS quoted_hours
FROM requests
LEFT JOIN history USING (origin_region, destination_region, service_type)
