-- Landed scan rows, typed, with the problems of each as (column, problem).
WITH typed AS (
    SELECT
        * REPLACE (try_cast(
            regexp_extract(event_timestamp, '^\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?$')
            AS TIMESTAMPTZ
        ) AS event_timestamp),
        to_json(event_drops) AS landed
    FROM event_drops
)
SELECT
    * EXCLUDE (landed),
    [
        [name, if((landed ->> name) IS NULL, 'missing', 'unreadable')]
        FOR name IN ['event_id', 'package_id', 'event_type', 'event_timestamp'] IF (to_json(typed) ->> name) IS NULL
    ] AS problems
FROM typed
