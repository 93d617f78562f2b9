-- The posts of all three origins in the staging columns, valid or not.
-- uses: judged_posts
SELECT origin, message_id, change_id,
    id AS post_id,
    trim(text, ' ') AS post_text,
    upper(trim(brand_mentioned, ' ')) AS brand_mentioned,
    timestamp AS post_timestamp,
    user_id,
    ifnull(user_followers, 0) AS user_followers,
    lower(platform) AS platform,
    trim(location, ' ') AS location_clean,
    ifnull(language, 'en') AS language_code,
    verified_user IS TRUE AS is_verified_user,
    list_sum([0, retweets, likes, replies, upvotes, comments])::BIGINT AS total_engagement,
    if(user_followers > 0, list_sum([0, retweets, likes, replies]) / user_followers, 0)
        AS engagement_rate,
    original_sentiment_score AS sentiment_score,
    if(abs(sentiment_score) > 0.2, if(sentiment_score > 0, 'positive', 'negative'), 'neutral')
        AS sentiment_category,
    ingestion_date AS processing_date,
    CASE WHEN (post_text <> '') IS NOT TRUE THEN 0.5
        WHEN (trim(brand_mentioned, ' ') <> '') IS NOT TRUE THEN 0.6
        ELSE if(post_timestamp IS NULL, 0.7, 1) END::DOUBLE AS data_quality_score,
    reject_reason
FROM judged_posts
