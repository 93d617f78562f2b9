-- uses: valid_answers
SELECT post_seq, reply_id, id AS post_id, text, response_priority AS priority, urgency,
    sentiment_label AS sentiment
FROM valid_answers JOIN analysis_posts USING (post_seq)
WHERE kind = 'insights' AND (requires_response OR response_priority = 'high')
QUALIFY reply_id = min(reply_id) OVER (PARTITION BY post_seq)
