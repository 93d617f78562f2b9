-- Each reply with its status, its JSON document, its sentiment object and its brand entries.
WITH unfenced AS (
    SELECT *, regexp_replace(reply, '(?s)^\s*```(?:json)?(.*)```\s*$', '\1') AS body
    FROM model_replies
), parts AS (
    SELECT *,
        if(kind = 'insights', doc -> '$.sentiment', doc) AS feeling,
        CASE WHEN kind = 'insights' THEN doc -> '$.brands[*]'
            WHEN kind <> 'brands' THEN []
            WHEN json_type(doc) = 'ARRAY' THEN doc -> '$[*]' ELSE [doc] END AS entries,
        [entry FOR entry IN entries IF json_type(entry, '$.brand_name') = 'VARCHAR'] AS usable
    FROM (SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS doc FROM unfenced)
)
SELECT *,
    CASE
        WHEN reply IS NULL THEN 'no_reply'
        WHEN doc IS NULL THEN 'not_json'
        WHEN kind = 'brands' AND len(usable) = len(entries) THEN 'valid'
        WHEN kind IN ('sentiment', 'insights')
            AND json_type(feeling, '$.sentiment_score') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            AND json_type(feeling, '$.sentiment_label') = 'VARCHAR' THEN 'valid'
        ELSE 'wrong_shape'
    END AS status
FROM parts
