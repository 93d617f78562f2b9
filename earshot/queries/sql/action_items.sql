-- uses: batch_analyze_posts
SELECT post_seq, run_date, post_id, original_text AS text, response_priority AS priority, urgency,
    sentiment_label AS sentiment, brand_names AS brands, ifnull(reasoning, '') AS reason
FROM batch_analyze_posts
WHERE requires_response OR response_priority = 'high'
