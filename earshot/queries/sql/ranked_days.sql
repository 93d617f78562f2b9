-- The daily mart with each row's rank and the grade of its date.
-- uses: daily_brand_sentiment, brand_rankings, data_quality_metrics
SELECT date_key, brand_name, total_mentions, unique_posts, avg_sentiment_score, positive_count,
    negative_count, total_engagement, unique_locations, sentiment_trend, overall_rank, rank_change,
    quality_status
FROM daily_brand_sentiment
JOIN (SELECT ranking_date AS date_key, * FROM brand_rankings) USING (date_key, brand_name)
JOIN data_quality_metrics ON check_date = date_key
