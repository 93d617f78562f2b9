-- Posts of all three origins, each with the staging rule that it breaks, if any.
-- uses: ingest_post_messages
SELECT *,
    CASE
        WHEN text IS NULL THEN 'null_text'
        WHEN brand_mentioned IS NULL THEN 'null_brand'
        WHEN timestamp IS NULL THEN 'null_timestamp'
        WHEN platform IS NULL THEN 'null_platform'
        WHEN ingestion_date IS NULL THEN 'null_date'
        WHEN length(id) > 100 OR length(user_id) > 100
            OR length(upper(trim(brand_mentioned, ' '))) > 100
            OR length(trim(text, ' ')) > 5000 OR length(trim(location, ' ')) > 200
            OR length(lower(platform)) > 50 OR length(language) > 10 THEN 'too_long'
    END AS reject_reason
FROM (
    SELECT 'table' AS origin, * FROM raw_social_posts
    UNION ALL BY NAME
    SELECT 'queue' AS origin, * FROM ingest_post_messages
    UNION ALL BY NAME
    SELECT 'changes' AS origin, * FROM post_changes WHERE change_action = 'INSERT'
)
