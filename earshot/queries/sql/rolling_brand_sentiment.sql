-- uses: stage_posts
WITH calendar AS (
    SELECT brand_mentioned AS brand_name,
        unnest(generate_series(min(processing_date), max(processing_date), INTERVAL 1 DAY))::DATE
            AS date_key
    FROM stage_posts
    GROUP BY 1
)
SELECT brand_name, date_key,
    count() FILTER (processing_date = date_key) AS mentions,
    count(post_id) AS mentions_7d,
    mean(sentiment_score) AS avg_sentiment_7d,
    mean((sentiment_category = 'negative')::INT) AS negative_ratio_7d
FROM calendar
LEFT JOIN stage_posts
    ON brand_mentioned = brand_name AND processing_date BETWEEN date_key - 6 AND date_key
GROUP BY 1, 2
