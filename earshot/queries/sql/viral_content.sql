-- uses: deduplicate_posts
SELECT post_id AS content_id, brand_mentioned AS brand_name, post_text, platform, sentiment_score,
    sentiment_category, total_engagement,
    row_number() OVER (brand ORDER BY total_engagement DESC, post_id) AS engagement_rank,
    post_timestamp::DATE AS post_date,
    total_engagement / nullif(mean(total_engagement) OVER brand, 0) AS virality_score
FROM deduplicate_posts
WHERE post_timestamp >= DATE '2024-06-23'
WINDOW brand AS (PARTITION BY brand_mentioned)
QUALIFY engagement_rank <= 100
