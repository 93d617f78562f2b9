-- uses: stage_posts
SELECT * EXCLUDE (defects),
    greatest((total_records - defects) / total_records, 0) AS quality_score,
    CASE WHEN defects * 50 <= total_records THEN 'PASS'
        WHEN defects * 20 <= total_records THEN 'WARN' ELSE 'FAIL' END AS quality_status
FROM (
    SELECT processing_date AS check_date, 'staging_social_posts' AS table_name,
        count() AS total_records,
        count() - count(sentiment_score) AS null_sentiment_count,
        count() FILTER (isnan(sentiment_score) OR abs(sentiment_score) > 1) AS invalid_scores,
        count() - count(DISTINCT post_id) AS duplicate_records,
        (epoch_us(processing_date + 1) - epoch_us(max(post_timestamp))) / 3.6e9
            AS data_freshness_hours,
        null_sentiment_count + invalid_scores + duplicate_records AS defects
    FROM stage_posts
    GROUP BY processing_date
)
