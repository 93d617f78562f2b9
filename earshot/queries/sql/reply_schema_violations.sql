-- uses: judged_replies
WITH rules(kind, parent, field_name, expected, allowed, low, high) AS (VALUES
    ('insights', '$.sentiment.', 'sentiment_score', 'number', NULL, -1, 1),
    ('insights', '$.sentiment.', 'sentiment_label', 'VARCHAR',
        ['positive', 'negative', 'neutral'], NULL, NULL),
    ('insights', '$.sentiment.', 'confidence', 'number', NULL, 0, 1),
    ('insights', '$.sentiment.', 'emotions', 'strings', NULL, NULL, NULL),
    ('insights', '$.sentiment.', 'key_phrases', 'strings', NULL, NULL, NULL),
    ('insights', '$.sentiment.', 'reasoning', 'VARCHAR', NULL, NULL, NULL),
    ('insights', '$.', 'brands', 'ARRAY', NULL, NULL, NULL),
    ('insights', '$.', 'topics', 'strings', NULL, NULL, NULL),
    ('insights', '$.', 'user_intent', 'VARCHAR',
        ['complaint', 'praise', 'inquiry', 'comparison', 'general'], NULL, NULL),
    ('insights', '$.', 'urgency', 'VARCHAR', ['high', 'medium', 'low'], NULL, NULL),
    ('insights', '$.', 'requires_response', 'BOOLEAN', NULL, NULL, NULL),
    ('insights', '$.', 'response_priority', 'VARCHAR', ['high', 'medium', 'low'], NULL, NULL)
)
SELECT reply_id, field_name,
    CASE
        WHEN ifnull(json_type(found), 'NULL') = 'NULL' THEN 'missing'
        WHEN NOT CASE expected
            WHEN 'number' THEN json_type(found) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            WHEN 'strings' THEN json_type(found) = 'ARRAY'
                AND list_has_all(['VARCHAR'], json_type(found, '$[*]'))
            ELSE json_type(found) = expected END THEN 'wrong_type'
        WHEN NOT list_contains(allowed, found ->> '$')
            OR try_cast(found AS DOUBLE) NOT BETWEEN low AND high THEN 'not_allowed'
    END AS problem
FROM (
    SELECT *, doc -> (parent || field_name) AS found
    FROM judged_replies JOIN rules USING (kind)
    WHERE status = 'valid'
)
WHERE problem IS NOT NULL
