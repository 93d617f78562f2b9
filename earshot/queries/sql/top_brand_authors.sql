-- uses: deduplicate_posts
SELECT brand_mentioned AS brand_name,
    row_number() OVER (PARTITION BY brand_mentioned ORDER BY sum(total_engagement) DESC, user_id)
        AS author_rank,
    user_id,
    count() AS posts,
    sum(total_engagement)::BIGINT AS total_engagement,
    max(user_followers) AS followers,
    mean(sentiment_score) AS avg_sentiment,
    if(abs(round(avg_sentiment, 9)) > 0.2, if(avg_sentiment > 0, 'advocate', 'critic'), 'neutral')
        AS stance
FROM deduplicate_posts
WHERE user_id IS NOT NULL
GROUP BY brand_mentioned, user_id
QUALIFY author_rank <= 10
