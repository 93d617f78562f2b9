-- uses: daily_brand_sentiment
SELECT brand_name, date_key, avg_sentiment_score, avg_engagement_per_post, total_mentions,
    format('{} Sentiment, {} Engagement',
        if(round(avg_sentiment_score, 9) > 0.3, 'High', 'Low'),
        if(avg_sentiment_score IS NOT NULL AND avg_engagement_per_post > 100, 'High', 'Low')
    ) AS engagement_sentiment_quadrant
FROM daily_brand_sentiment
WHERE date_key >= DATE '2024-06-23'
