-- One row per change of a customer's tracked attributes.
WITH loads AS (
    SELECT DISTINCT ON (customer_id, _loaded_at) * FROM customers ORDER BY COLUMNS(*) DESC NULLS LAST
), tracked AS (
    SELECT
        customer_id, _loaded_at, created_at,
        lower(regexp_replace(COLUMNS(['customer_type', 'tier']), '^[\s\pZ]+|[\s\pZ]+$', '', 'g')),
        regexp_replace(name, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS name,
        is_active IS NOT false AS is_active
    FROM loads
), changes AS (
    SELECT * FROM tracked
    QUALIFY (customer_type, name, tier, is_active) IS DISTINCT FROM
        lag((customer_type, name, tier, is_active)) OVER (PARTITION BY customer_id ORDER BY _loaded_at)
)
SELECT
    customer_id, row_number() OVER history AS version, customer_type, name, tier, is_active,
    if(row_number() OVER history = 1, least(created_at, _loaded_at), _loaded_at) AS valid_from,
    lead(_loaded_at, 1, '9999-12-31 00:00:00+00') OVER history AS valid_to,
    lead(_loaded_at) OVER history IS NULL AS is_current
FROM changes
WINDOW history AS (PARTITION BY customer_id ORDER BY _loaded_at)
