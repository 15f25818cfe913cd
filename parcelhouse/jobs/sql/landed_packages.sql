-- Landed package rows, typed, with the problems of each as (column, problem).
WITH typed AS (
    SELECT
        * REPLACE (
            try_cast(regexp_extract(created_at, '^\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?$')
                AS TIMESTAMPTZ) AS created_at,
            try_cast(regexp_extract(estimated_delivery_date, '^\d{4}-\d\d-\d\d$') AS DATE) AS estimated_delivery_date,
            try_cast(regexp_extract(actual_delivery_date, '^\d{4}-\d\d-\d\d$') AS DATE) AS actual_delivery_date
        ),
        to_json(package_drops) AS landed
    FROM package_drops
)
SELECT
    * EXCLUDE (landed),
    [[name, 'missing'] FOR name IN [
        'package_id', 'tracking_number', 'sender_customer_id', 'recipient_customer_id', 'origin_location_id',
        'destination_location_id', 'weight_lbs', 'service_type', 'created_at', 'estimated_delivery_date', 'status'
    ] IF (landed ->> name) IS NULL]
    || [
        [name, 'unreadable'] FOR name IN ['created_at', 'estimated_delivery_date', 'actual_delivery_date']
        IF (landed ->> name) IS NOT NULL AND (to_json(typed) ->> name) IS NULL
    ] AS problems
FROM typed
