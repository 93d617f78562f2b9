-- uses: judged_posts
WITH uses AS (
    SELECT upper(trim(brand_mentioned, ' ')) AS brand_name, id, ingestion_date,
        lower(ltrim(trim(unnest(hashtags), ' '), '#')) AS hashtag
    FROM judged_posts
    WHERE origin = 'table' AND reject_reason IS NULL
), gains AS (
    SELECT brand_name, hashtag,
        count(DISTINCT id) FILTER (ingestion_date BETWEEN '2024-06-24' AND '2024-06-30')
            AS posts_now,
        count(DISTINCT id) FILTER (ingestion_date BETWEEN '2024-06-17' AND '2024-06-23')
            AS posts_before,
        posts_now - posts_before AS gain
    FROM uses
    WHERE hashtag <> ''
    GROUP BY 1, 2
)
SELECT brand_name,
    row_number() OVER (PARTITION BY brand_name ORDER BY gain DESC, hashtag) AS trend_rank,
    hashtag, posts_now, posts_before, gain
FROM gains
WHERE gain > 0
QUALIFY trend_rank <= 5
