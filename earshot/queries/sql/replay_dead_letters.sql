-- uses: message_dead_letters
-- rerun: sound = ingest_post_messages with repairs_as_messages as post_messages
WITH deciding AS (
    SELECT *
    FROM message_repairs
    WHERE action = 'discard' OR repair_id IN (SELECT message_id FROM sound)
    QUALIFY repair_id = min(repair_id) OVER (PARTITION BY message_id)
)
SELECT letter.message_id, reason,
    CASE action WHEN 'replay' THEN 'replayed' WHEN 'discard' THEN 'discarded' ELSE 'open' END
        AS status,
    (SELECT count() FROM message_repairs r WHERE r.message_id = letter.message_id
        AND (r.repair_id > deciding.repair_id) IS NOT TRUE) AS attempts,
    repair_id, repaired_at AS closed_at, sound.* EXCLUDE (message_id)
FROM message_dead_letters letter
LEFT JOIN deciding ON deciding.message_id = letter.message_id
LEFT JOIN sound ON sound.message_id = repair_id
