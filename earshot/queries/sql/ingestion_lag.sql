-- uses: judged_posts
SELECT ingestion_date, lower(platform) AS platform,
    count() AS posts,
    list(waited ORDER BY waited)[(posts * 50 + 99) // 100] AS median_lag,
    list(waited ORDER BY waited)[(posts * 95 + 99) // 100] AS p95_lag,
    max(waited) AS max_lag,
    count() FILTER (timestamp::DATE < ingestion_date) AS late_posts,
    count() FILTER (waited < 0) AS future_posts
FROM (
    SELECT *, (epoch_us(processing_timestamp) - epoch_us(timestamp)) / 1e6 AS waited
    FROM judged_posts
    WHERE origin = 'table' AND reject_reason IS NULL AND processing_timestamp IS NOT NULL
)
GROUP BY 1, 2
