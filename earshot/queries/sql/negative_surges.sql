-- uses: deduplicate_posts
WITH negative AS (
    SELECT *, brand_mentioned AS brand_name, date_trunc('hour', post_timestamp) AS clock
    FROM deduplicate_posts
    WHERE sentiment_category = 'negative'
), surging AS (
    SELECT *
    FROM (SELECT brand_name, clock, count() AS posts FROM negative GROUP BY ALL)
    QUALIFY posts >= 5 AND posts * 168 >= 4 * ifnull(sum(posts) OVER (
        PARTITION BY brand_name ORDER BY clock
        RANGE BETWEEN INTERVAL 168 HOUR PRECEDING AND INTERVAL 1 HOUR PRECEDING), 0)
), episodes AS (
    SELECT *,
        clock - to_hours(row_number() OVER (PARTITION BY brand_name ORDER BY clock)) AS episode
    FROM surging
)
SELECT brand_name, min(clock) AS surge_start, max(clock) + INTERVAL 1 HOUR AS surge_end,
    count() AS negative_posts, max(posts) AS peak_posts,
    first(post_id ORDER BY total_engagement DESC, post_id) AS top_post_id
FROM episodes JOIN negative USING (brand_name, clock)
GROUP BY brand_name, episode
