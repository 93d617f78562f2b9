-- uses: judged_messages
SELECT message_id,
    doc ->> 'id' AS id,
    doc ->> 'text' AS text,
    doc ->> 'brand_mentioned' AS brand_mentioned,
    try_cast(doc ->> 'timestamp' AS TIMESTAMP) AS timestamp,
    doc ->> 'user_id' AS user_id,
    try_cast(doc ->> 'user_followers' AS BIGINT) AS user_followers,
    try_cast(doc ->> 'retweets' AS BIGINT) AS retweets,
    try_cast(doc ->> 'likes' AS BIGINT) AS likes,
    try_cast(doc ->> 'replies' AS BIGINT) AS replies,
    doc ->> 'location' AS location,
    doc ->> 'platform' AS platform,
    doc ->> 'language' AS language,
    try_cast(doc ->> 'verified_user' AS BOOLEAN) AS verified_user,
    try_cast(doc ->> 'original_sentiment_score' AS DOUBLE) AS original_sentiment_score,
    CASE WHEN json_type(doc, '$.hashtags') = 'ARRAY' THEN doc ->> '$.hashtags[*]' END AS hashtags,
    doc ->> 'subreddit' AS subreddit,
    try_cast(doc ->> 'upvotes' AS BIGINT) AS upvotes,
    try_cast(doc ->> 'downvotes' AS BIGINT) AS downvotes,
    try_cast(doc ->> 'comments' AS BIGINT) AS comments,
    enqueued_at AS processing_timestamp,
    enqueued_at::DATE AS ingestion_date
FROM judged_messages
WHERE reason IS NULL
