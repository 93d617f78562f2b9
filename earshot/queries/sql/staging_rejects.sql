-- uses: judged_posts
SELECT id, text, brand_mentioned, timestamp, platform, ingestion_date, reject_reason
FROM judged_posts
WHERE origin = 'table' AND reject_reason IS NOT NULL
