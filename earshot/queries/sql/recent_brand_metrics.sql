-- uses: daily_brand_sentiment
SELECT brand_name,
    mean(avg_sentiment_score) AS avg_sentiment,
    sum(total_mentions)::BIGINT AS total_mentions,
    mean(positive_ratio) AS avg_positive_ratio,
    mean(engagement_rate) AS avg_engagement_rate
FROM daily_brand_sentiment
WHERE date_key >= DATE '2024-06-23'
GROUP BY ALL
