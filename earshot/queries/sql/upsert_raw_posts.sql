-- uses: ingest_post_messages
SELECT id, processing_timestamp, message_id, likes, upvotes, retweets, replies, comments, text,
    brand_mentioned, original_sentiment_score, ingestion_date
FROM (FROM raw_social_posts UNION ALL BY NAME FROM ingest_post_messages)
QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY processing_timestamp DESC, message_id DESC, likes DESC, upvotes DESC, retweets DESC,
        replies DESC, comments DESC, text DESC, brand_mentioned DESC,
        original_sentiment_score DESC, ingestion_date DESC) = 1
