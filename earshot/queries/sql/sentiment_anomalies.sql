-- uses: deduplicate_posts, recent_baselines
SELECT post_id || '@2024-06-30' AS anomaly_id, brand_mentioned AS brand_name, post_id, post_text,
    sentiment_score,
    (sentiment_score - centre) / deviation AS z_score,
    total_engagement,
    if(z_score > 0, 'positive_spike', 'negative_spike') AS anomaly_type,
    DATE '2024-06-30' AS detection_date
FROM deduplicate_posts JOIN recent_baselines USING (brand_mentioned)
WHERE processing_date >= DATE '2024-05-31' AND isfinite(sentiment_score)
    AND abs(round(z_score, 9)) >= 3
