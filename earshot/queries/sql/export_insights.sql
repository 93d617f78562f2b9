-- uses: analyses
SELECT post_seq, run_date, post_id, platform, original_text,
    if(source = 'error', NULL, struct_pack(
        sentiment_score, sentiment_label, confidence, emotions, key_phrases, reasoning)) AS sentiment,
    brands, topics, user_intent, urgency, requires_response, response_priority,
    if(source = 'error', 'The post has no text and no valid model reply.', NULL) AS error
FROM analyses
WHERE kind = 'insights'
