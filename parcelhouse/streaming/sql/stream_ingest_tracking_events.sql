-- The valid messages as event rows.
SELECT * EXCLUDE (payload, reason), event_timestamp::DATE AS event_date FROM judged_messages WHERE reason IS NULL
