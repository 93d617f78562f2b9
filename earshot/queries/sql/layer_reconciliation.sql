-- uses: judged_posts
SELECT ingestion_date,
    count() AS raw_rows,
    count() FILTER (text IS NULL OR brand_mentioned IS NULL) AS filtered_rows,
    count(reject_reason) - filtered_rows AS rejected_rows,
    raw_rows - count(reject_reason) AS staged_rows,
    count(DISTINCT id) FILTER (last_staged = ingestion_date) AS current_posts,
    staged_rows - current_posts AS superseded_rows,
    count(DISTINCT id) FILTER (last_staged IS NULL) AS lost_posts
FROM (
    SELECT *,
        max(ingestion_date) FILTER (reject_reason IS NULL) OVER (PARTITION BY id) AS last_staged
    FROM judged_posts
    WHERE origin = 'table'
)
GROUP BY ingestion_date
