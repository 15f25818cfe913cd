-- Each sender's first package, and what they sent in the 90 days after it was due.
WITH firsts AS (
    SELECT DISTINCT ON (sender_customer_id)
        sender_customer_id, package_id, estimated_delivery_date AS due,
        date_trunc('month', created_date)::DATE AS cohort_month,
        CASE
            WHEN status IN ('lost', 'returned', 'exception') THEN status
            WHEN actual_delivery_date IS NULL THEN 'unknown'
            WHEN is_on_time THEN 'on_time'
            ELSE 'late'
        END AS outcome
    FROM stg_packages
    WHERE sender_customer_id IS NOT NULL
    ORDER BY created_at, package_id
), followed AS (
    SELECT cohort_month, outcome, count(p.package_id) AS n, coalesce(sum(p.shipping_cost), 0) AS revenue
    FROM firsts f
    LEFT JOIN stg_packages p
        ON p.sender_customer_id = f.sender_customer_id AND p.package_id <> f.package_id
        AND p.created_date BETWEEN due + 1 AND due + 90
    WHERE due + 90 < DATE '2024-12-31'
    GROUP BY f.sender_customer_id, cohort_month, outcome
)
SELECT
    cohort_month, outcome, count(*) AS senders, count(*) FILTER (n > 0) AS repeat_senders,
    repeat_senders / senders AS repeat_rate, sum(n)::BIGINT AS repeat_packages, sum(revenue) AS repeat_revenue
FROM followed
GROUP BY cohort_month, outcome
