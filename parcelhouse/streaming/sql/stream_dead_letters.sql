-- The unusable messages.
SELECT message_id, publish_time, payload, reason FROM judged_messages WHERE reason IS NOT NULL
