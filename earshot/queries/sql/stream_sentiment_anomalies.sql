-- uses: cleaned_posts, recent_baselines
SELECT message_id, post_id, brand_mentioned AS brand_name, sentiment_score,
    (sentiment_score - centre) / deviation AS z_score,
    if(z_score > 0, 'positive_spike', 'negative_spike') AS anomaly_type
FROM cleaned_posts JOIN recent_baselines USING (brand_mentioned)
WHERE origin = 'queue' AND isfinite(sentiment_score) AND abs(round(z_score, 9)) >= 3
