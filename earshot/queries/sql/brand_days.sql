-- Each date and brand of the daily or the hourly mart, with its figures from four marts.
-- uses: ranked_days, hourly_sentiment_trends, location_sentiment
SELECT date_key, brand_name, total_mentions, avg_sentiment_score, total_engagement, sentiment_trend,
    overall_rank, rank_change, hourly_mentions, located_mentions
FROM ranked_days
FULL JOIN (
    SELECT date_key, brand_name, sum(mentions_count)::BIGINT AS hourly_mentions
    FROM hourly_sentiment_trends GROUP BY ALL
) USING (date_key, brand_name)
LEFT JOIN (
    SELECT date_key, brand_name, sum(mentions_count)::BIGINT AS located_mentions
    FROM location_sentiment GROUP BY ALL
) USING (date_key, brand_name)
