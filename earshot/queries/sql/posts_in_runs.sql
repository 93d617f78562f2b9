-- rerun: collected = deduplicate_posts with posts_of_both_collectors as raw_social_posts
WITH worded AS (
    SELECT *,
        lower(trim(regexp_replace(post_text, '[\x09-\x0D\p{Z}]+', ' ', 'g'))) AS wording,
        CASE WHEN sentiment_score BETWEEN -1 AND 1 THEN sentiment_score END AS score
    FROM collected
), paused AS (
    SELECT *,
        lag(post_timestamp) OVER (PARTITION BY wording ORDER BY post_timestamp) AS previous
    FROM worded
), chained AS (
    SELECT *,
        max(post_timestamp) FILTER (previous IS NULL OR post_timestamp > previous + INTERVAL 1 HOUR)
            OVER (PARTITION BY wording ORDER BY post_timestamp) AS first_posted
    FROM paused
)
SELECT *,
    wording <> ''
        AND count(DISTINCT user_id) OVER (PARTITION BY wording, first_posted) >= 5 AS in_burst
FROM chained
