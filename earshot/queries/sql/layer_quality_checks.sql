-- uses: score_raw_posts, stage_posts
SELECT * EXCLUDE (defects),
    greatest((total_records - defects) / total_records, 0) AS quality_score,
    CASE WHEN defects * 50 <= total_records THEN 'PASS'
        WHEN defects * 20 <= total_records THEN 'WARN' ELSE 'FAIL' END AS quality_status
FROM (
    SELECT coalesce(ingestion_date, DATE '2024-06-30') AS check_date, table_name,
        count() AS total_records,
        count() - count(score) AS null_sentiment_count,
        count() FILTER (isnan(score) OR abs(score) > 1) AS invalid_scores,
        count() - count(DISTINCT id) AS duplicate_records,
        (epoch_us(check_date + 1) - epoch_us(max(timestamp))) / 3.6e9 AS data_freshness_hours,
        null_sentiment_count + invalid_scores + duplicate_records AS defects
    FROM (
        SELECT 'raw_social_posts' AS table_name, id, original_sentiment_score AS score, timestamp,
            ingestion_date
        FROM raw_social_posts
        UNION ALL
        SELECT 'raw_sentiment_processed', id, calculated_sentiment, timestamp, ingestion_date
        FROM score_raw_posts
        UNION ALL
        SELECT 'staging_social_posts', post_id, sentiment_score, post_timestamp, processing_date
        FROM stage_posts
    )
    GROUP BY 1, 2
)
