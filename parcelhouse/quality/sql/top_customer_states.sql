-- The twenty states with the most customers.
SELECT
    address_state AS state, count(*) AS customers, row_number() OVER (ORDER BY count(*) DESC, address_state) AS position
FROM stg_customers
WHERE address_state IS NOT NULL
GROUP BY address_state
QUALIFY position <= 20
