SELECT * REPLACE (
    coalesce(processing_timestamp, TIMESTAMP '2024-06-30 23:59:59') AS processing_timestamp,
    coalesce(ingestion_date, DATE '2024-06-30') AS ingestion_date)
FROM raw_social_posts
WHERE (length(id) > 100 OR length(brand_mentioned) > 100 OR length(user_id) > 100
    OR length(subreddit) > 100 OR length(text) > 5000 OR length(location) > 200
    OR length(platform) > 50 OR length(language) > 10) IS NOT TRUE
