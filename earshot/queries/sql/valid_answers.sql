-- The typed fields of each valid reply, and whether it is the last of its post and kind.
-- uses: judged_replies
SELECT reply_id, post_seq, kind,
    reply_id = max(reply_id) OVER (PARTITION BY post_seq, kind) AS is_latest,
    try_cast(feeling ->> 'sentiment_score' AS DOUBLE) AS sentiment_score,
    feeling ->> 'sentiment_label' AS sentiment_label,
    try_cast((feeling -> 'confidence')::VARCHAR AS DOUBLE) AS confidence,
    [(x ->> '$') FOR x IN json_extract(feeling, '$.emotions[*]') IF json_type(x) = 'VARCHAR'] AS emotions,
    [(x ->> '$') FOR x IN json_extract(feeling, '$.key_phrases[*]') IF json_type(x) = 'VARCHAR']
        AS key_phrases,
    if(json_type(feeling, '$.reasoning') = 'VARCHAR', feeling ->> 'reasoning', NULL) AS reasoning,
    [(entry ->> 'brand_name') FOR entry IN usable] AS brand_names,
    [(x ->> '$') FOR x IN json_extract(doc, '$.topics[*]') IF json_type(x) = 'VARCHAR'] AS topics,
    if(json_type(doc, '$.user_intent') = 'VARCHAR', doc ->> 'user_intent', NULL) AS user_intent,
    if(json_type(doc, '$.urgency') = 'VARCHAR', doc ->> 'urgency', NULL) AS urgency,
    CASE (doc -> 'requires_response')::VARCHAR WHEN 'true' THEN true WHEN 'false' THEN false END
        AS requires_response,
    if(json_type(doc, '$.response_priority') = 'VARCHAR', doc ->> 'response_priority', NULL)
        AS response_priority,
    [{
        brand_name: entry ->> 'brand_name',
        context: if(json_type(entry, '$.context') = 'VARCHAR', entry ->> 'context', NULL),
        sentiment_towards_brand: if(json_type(entry, '$.sentiment_towards_brand') = 'VARCHAR',
            entry ->> 'sentiment_towards_brand', NULL),
        comparison_with:
            [(x ->> '$') FOR x IN json_extract(entry, '$.comparison_with[*]') IF json_type(x) = 'VARCHAR'],
        purchase_intent: if(json_type(entry, '$.purchase_intent') = 'VARCHAR',
            entry ->> 'purchase_intent', NULL)
    } FOR entry IN usable] AS brands
FROM judged_replies
WHERE status = 'valid'
