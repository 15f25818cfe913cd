-- Each package's scans spelled as one word, a digit per step and a letter otherwise, and matched against a pattern.
WITH letters AS (
    SELECT *, CASE
        WHEN event_type IN (
            'WEATHER_DELAY', 'ADDRESS_ISSUE', 'RECIPIENT_UNAVAILABLE', 'CUSTOMS_HOLD', 'MECHANICAL_ISSUE', 'REROUTED'
        ) THEN 't'
        WHEN event_type = 'RETURN_INITIATED' THEN 'r'
        WHEN event_type = 'RETURNED_TO_SENDER' THEN 's'
        ELSE coalesce(list_position([
            'ORDER_PLACED', 'LABEL_CREATED', 'PICKED_UP', 'ARRIVED_AT_ORIGIN_HUB', 'DEPARTED_ORIGIN_HUB',
            'IN_TRANSIT', 'ARRIVED_AT_DESTINATION_HUB', 'OUT_FOR_DELIVERY', 'DELIVERED'
        ], event_type)::VARCHAR, 'x')
    END AS letter
    FROM stg_tracking_events
), words AS (
    SELECT package_id, status, coalesce(string_agg(letter, '' ORDER BY event_timestamp, event_id), '') AS word
    FROM stg_packages LEFT JOIN letters USING (package_id)
    GROUP BY ALL
)
SELECT
    package_id, status, length(word) AS event_count,
    regexp_full_match(word, CASE status
        WHEN 'delivered' THEN '123456789'
        WHEN 'out_for_delivery' THEN '12345678'
        WHEN 'in_transit' THEN '1234(5|56)?'
        WHEN 'exception' THEN '123(4|45|456)?t'
        WHEN 'returned' THEN '1234(5|56|567)?rs'
        ELSE '123'
    END) AS conforms,
    regexp_extract_all(word, '\d') <> list_sort(regexp_extract_all(word, '\d')) AS out_of_order
FROM words
