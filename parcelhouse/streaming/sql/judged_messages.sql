-- Every message with its event fields, and the reason why it is unusable, if it is.
SELECT
    message_id, publish_time, payload,
    doc ->> 'event_id' AS event_id, doc ->> 'package_id' AS package_id, doc ->> 'location_id' AS location_id,
    doc ->> 'event_type' AS event_type,
    try_cast(regexp_extract(
        doc ->> 'event_timestamp', '^\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?$'
    ) AS TIMESTAMPTZ) AS event_timestamp,
    doc ->> 'driver_id' AS driver_id, doc ->> 'vehicle_id' AS vehicle_id, doc ->> 'notes' AS notes,
    try_cast(doc ->> 'latitude' AS DOUBLE) AS latitude, try_cast(doc ->> 'longitude' AS DOUBLE) AS longitude,
    CASE
        WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
        WHEN event_id || package_id || event_type || (doc ->> 'event_timestamp') IS NULL THEN 'missing_field'
        WHEN event_timestamp IS NULL
            OR json_type(doc, 'latitude') NOT IN ('NULL', 'DOUBLE', 'BIGINT', 'UBIGINT')
            OR json_type(doc, 'longitude') NOT IN ('NULL', 'DOUBLE', 'BIGINT', 'UBIGINT') THEN 'bad_value'
    END AS reason
FROM (SELECT *, try_cast(payload AS JSON) AS doc FROM tracking_messages)
