-- Packages by month, service and sender tier, against the same month a year earlier.
WITH levels AS (
    SELECT
        date_trunc('month', p.created_date)::DATE AS month, service_type, coalesce(tier, 'unknown') AS tier,
        count(*) AS packages, count(DISTINCT sender_customer_id) AS senders, sum(shipping_cost) AS revenue,
        avg(is_on_time::INT) AS on_time_rate
    FROM stg_packages p
    LEFT JOIN stg_customers ON customer_id = sender_customer_id
    GROUP BY ALL
)
SELECT
    levels.*, coalesce(earlier.packages, 0) AS prior_year_packages,
    levels.packages / earlier.packages AS volume_vs_prior_year
FROM levels
LEFT JOIN levels earlier
    ON earlier.service_type = levels.service_type AND earlier.tier = levels.tier
    AND earlier.month = levels.month - INTERVAL 12 MONTH
