-- Every current record that breaks a rule on amounts, transit time, e-mail or state.
SELECT
    'positive_value' AS rule, 'packages' AS table_name, 'weight_lbs' AS column_name, package_id AS record_id,
    NULL::VARCHAR AS text_value, weight_lbs AS number_value
FROM stg_packages WHERE weight_lbs < 0
UNION ALL
SELECT 'positive_value', 'packages', 'shipping_cost', package_id, NULL, shipping_cost
FROM stg_packages WHERE shipping_cost < 0
UNION ALL
SELECT 'transit_time_reasonable', 'packages', 'actual_transit_hours', package_id, NULL, actual_transit_hours
FROM int_deliveries_enriched WHERE actual_transit_hours NOT BETWEEN 0 AND 720
UNION ALL
SELECT 'valid_email', 'customers', 'email', customer_id, email, NULL
FROM stg_customers WHERE NOT regexp_full_match(email, '[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}')
UNION ALL
SELECT 'valid_state', 'customers', 'address_state', customer_id, address_state, NULL
FROM stg_customers WHERE address_state NOT IN (SELECT state_code FROM state_codes)
UNION ALL
SELECT 'valid_state', 'locations', 'state', location_id, state, NULL
FROM stg_locations WHERE state NOT IN (SELECT state_code FROM state_codes)
