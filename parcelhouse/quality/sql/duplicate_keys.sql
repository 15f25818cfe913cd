-- Ids with several raw rows, with their loads and different contents.
SELECT
    table_name, key_value, count(*) AS row_count,
    count(DISTINCT _loaded_at) AS load_count, count(DISTINCT content) AS distinct_contents
FROM (
    SELECT 'packages', package_id, _loaded_at, json_array(*COLUMNS(* EXCLUDE (_loaded_at))) FROM packages
    UNION ALL
    SELECT 'tracking_events', event_id, _loaded_at, json_array(*COLUMNS(* EXCLUDE (_loaded_at))) FROM tracking_events
    UNION ALL
    SELECT 'customers', customer_id, _loaded_at, json_array(*COLUMNS(* EXCLUDE (_loaded_at))) FROM customers
) AS loaded (table_name, key_value, _loaded_at, content)
GROUP BY ALL
HAVING count(*) > 1
