-- uses: stage_posts
WITH platforms AS (
    SELECT brand_mentioned AS brand_name, platform,
        count() FILTER (processing_date < '2024-06-24') AS posts_before,
        count() FILTER (processing_date >= '2024-06-24') AS posts_now,
        mean(sentiment_score) FILTER (processing_date < '2024-06-24') AS sentiment_before,
        mean(sentiment_score) FILTER (processing_date >= '2024-06-24') AS sentiment_now
    FROM stage_posts
    WHERE processing_date BETWEEN '2024-06-17' AND '2024-06-30' AND sentiment_score BETWEEN -1 AND 1
    GROUP BY 1, 2
), brands AS (
    SELECT brand_name, sum(posts_before) AS all_before, sum(posts_now) AS all_now,
        sum(posts_now * sentiment_now) / all_now
            - sum(posts_before * sentiment_before) / all_before AS brand_change
    FROM platforms
    GROUP BY 1
    HAVING all_before > 0 AND all_now > 0
)
SELECT platforms.*,
    ifnull(sentiment_now - sentiment_before, 0)
        * (posts_now / all_now + posts_before / all_before) / 2 AS tone_effect,
    ifnull(sentiment_now, 0) * posts_now / all_now
        - ifnull(sentiment_before, 0) * posts_before / all_before - tone_effect AS mix_effect,
    brand_change
FROM platforms JOIN brands USING (brand_name)
