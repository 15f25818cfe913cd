-- Ids that packages name but no customer has.
SELECT customer_id, count(*) FILTER (sends) AS sender_rows, count(*) FILTER (NOT sends) AS recipient_rows
FROM (
    SELECT sender_customer_id AS customer_id, true AS sends FROM packages
    UNION ALL SELECT recipient_customer_id, false FROM packages
)
ANTI JOIN customers USING (customer_id)
WHERE customer_id IS NOT NULL
GROUP BY ALL
