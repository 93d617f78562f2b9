-- uses: ranked_days, hourly_sentiment_trends, location_sentiment, viral_content
-- uses: sentiment_anomalies, deduplicate_posts
SELECT date_key, brand_name, total_mentions, avg_sentiment_score, overall_rank, quality_status,
    (SELECT first(hour_of_day ORDER BY mentions_count DESC, hour_of_day)
        FROM hourly_sentiment_trends h
        WHERE h.date_key = d.date_key AND h.brand_name = d.brand_name) AS peak_hour,
    (SELECT first(location ORDER BY mentions_count DESC, location) FROM location_sentiment l
        WHERE l.date_key = d.date_key AND l.brand_name = d.brand_name) AS top_location,
    (SELECT count() FROM viral_content v
        WHERE v.post_date = d.date_key AND v.brand_name = d.brand_name) AS viral_posts,
    (SELECT count() FROM sentiment_anomalies a JOIN deduplicate_posts p USING (post_id)
        WHERE p.processing_date = d.date_key AND a.brand_name = d.brand_name) AS anomalies
FROM ranked_days d
