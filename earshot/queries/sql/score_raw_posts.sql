-- uses: text_scores
SELECT id, text, brand_mentioned, timestamp, platform,
    lexicon_score AS calculated_sentiment,
    ifnull(lexicon_label, 'neutral') AS sentiment_category,
    list_sum([0, retweets, likes, replies, upvotes, comments])::BIGINT AS total_engagement,
    if(user_followers > 0, list_sum([0, retweets, likes, replies]) / user_followers, 0)
        AS engagement_rate,
    location, processing_timestamp, ingestion_date
FROM raw_social_posts LEFT JOIN text_scores USING (text)
