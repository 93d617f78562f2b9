-- uses: deduplicate_posts
SELECT brand_mentioned AS brand_name, post_text,
    count() AS posts,
    count(DISTINCT user_id) AS authors,
    min(post_timestamp) AS first_posted,
    max(post_timestamp) AS last_posted,
    mean(sentiment_score) AS avg_sentiment,
    sum(total_engagement)::BIGINT AS total_engagement
FROM deduplicate_posts
WHERE post_text <> ''
GROUP BY 1, 2
HAVING authors >= 3
