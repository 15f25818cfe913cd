-- Every stored day after 9 to 15 December are restated from the landed files.
WITH restated AS (
    SELECT *, true AS restated FROM accepted_packages WHERE created_at::DATE BETWEEN '2024-12-09' AND '2024-12-15'
), kept AS (
    SELECT *, false FROM packages WHERE created_at::DATE NOT IN (SELECT created_at::DATE FROM restated)
)
SELECT
    created_at::DATE AS created_date, count(*) AS row_count, count(DISTINCT package_id) AS distinct_packages,
    coalesce(sum(shipping_cost), 0) AS total_cost, max(_loaded_at) AS last_loaded_at, restated
FROM (SELECT * FROM restated UNION ALL SELECT * FROM kept)
GROUP BY ALL
