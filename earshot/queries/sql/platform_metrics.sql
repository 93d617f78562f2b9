-- uses: stage_posts
SELECT platform, brand_mentioned,
    count() AS post_count,
    mean(sentiment_score) AS avg_sentiment,
    mean(total_engagement) AS avg_engagement,
    mean(engagement_rate) AS avg_engagement_rate
FROM stage_posts
WHERE processing_date >= DATE '2024-06-23'
GROUP BY ALL
