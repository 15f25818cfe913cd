-- Current customers with normalised contact details.
WITH newest AS (
    SELECT DISTINCT ON (customer_id) * FROM customers ORDER BY _loaded_at DESC, COLUMNS(*) DESC NULLS LAST
), trimmed AS (
    SELECT
        customer_id, phone, created_at, is_active, _loaded_at,
        regexp_replace(COLUMNS('^(customer_type|name|email|address_.*|tier)$'), '^[\s\pZ]+|[\s\pZ]+$', '', 'g')
    FROM newest
)
SELECT
    customer_id,
    lower(customer_type) AS customer_type,
    name,
    lower(email) AS email,
    regexp_replace(phone, '\D', '', 'g') AS phone_normalized,
    phone AS phone_original,
    address_street,
    address_city,
    upper(address_state) AS address_state,
    address_zip_code,
    coalesce(upper(address_country), 'US') AS address_country,
    created_at,
    created_at::DATE AS created_date,
    lower(tier) AS tier,
    is_active IS NOT false AS is_active,
    _loaded_at
FROM trimmed
