-- The hourly mart of the posts of each origin.
-- uses: cleaned_posts
SELECT origin, post_timestamp::DATE AS date_key, hour(post_timestamp) AS hour_of_day,
    brand_mentioned AS brand_name,
    count() AS mentions_count,
    mean(sentiment_score) AS avg_sentiment,
    sum(total_engagement)::BIGINT AS hourly_engagement
FROM cleaned_posts
GROUP BY ALL
