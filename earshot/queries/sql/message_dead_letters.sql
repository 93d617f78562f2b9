-- uses: judged_messages
SELECT message_id, message_key, payload, enqueued_at, reason
FROM judged_messages
WHERE reason IS NOT NULL
