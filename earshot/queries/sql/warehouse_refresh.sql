-- uses: stage_posts, staging_rejects, score_raw_posts, daily_brand_sentiment
-- uses: hourly_sentiment_trends, viral_content, sentiment_anomalies, location_sentiment
-- uses: brand_rankings, data_quality_metrics
SELECT *, 'SUCCESS' AS status
FROM (
    SELECT 'stage_posts' AS table_name, count() AS row_count FROM stage_posts
    UNION ALL SELECT 'staging_rejects', count() FROM staging_rejects
    UNION ALL SELECT 'score_raw_posts', count() FROM score_raw_posts
    UNION ALL SELECT 'daily_brand_sentiment', count() FROM daily_brand_sentiment
    UNION ALL SELECT 'hourly_sentiment_trends', count() FROM hourly_sentiment_trends
    UNION ALL SELECT 'viral_content', count() FROM viral_content
    UNION ALL SELECT 'sentiment_anomalies', count() FROM sentiment_anomalies
    UNION ALL SELECT 'location_sentiment', count() FROM location_sentiment
    UNION ALL SELECT 'brand_rankings', count() FROM brand_rankings
    UNION ALL SELECT 'data_quality_metrics', count() FROM data_quality_metrics
)
