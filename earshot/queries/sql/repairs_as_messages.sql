-- Each repair that asks for a replay, as a queue message under the repair's id.
SELECT repair_id AS message_id, NULL AS message_key, payload, repaired_at AS enqueued_at
FROM message_repairs
WHERE action = 'replay'
