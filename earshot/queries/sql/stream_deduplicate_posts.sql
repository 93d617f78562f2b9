-- uses: ingest_post_messages
SELECT id, message_id, processing_timestamp AS enqueued_at, text, brand_mentioned, timestamp,
    platform, likes, original_sentiment_score
FROM ingest_post_messages
QUALIFY message_id = min(message_id) OVER (PARTITION BY id)
