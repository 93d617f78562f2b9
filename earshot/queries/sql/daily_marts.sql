-- The daily mart twice: without the posts that the change records insert, and with them.
-- uses: cleaned_posts
SELECT *,
    CASE sign(round(avg_sentiment_score, 9) - round(lag(avg_sentiment_score) OVER history, 9))
        WHEN 1 THEN 'improving' WHEN -1 THEN 'declining' ELSE 'stable'
    END AS sentiment_trend
FROM (
    SELECT with_changes, processing_date AS date_key, brand_mentioned AS brand_name,
        count() AS total_mentions,
        count(DISTINCT post_id) AS unique_posts,
        mean(sentiment_score) AS avg_sentiment_score,
        stddev_samp(sentiment_score) AS sentiment_volatility,
        count() FILTER (sentiment_category = 'positive') AS positive_count,
        count() FILTER (sentiment_category = 'negative') AS negative_count,
        count() FILTER (sentiment_category = 'neutral') AS neutral_count,
        positive_count / total_mentions AS positive_ratio,
        negative_count / total_mentions AS negative_ratio,
        neutral_count / total_mentions AS neutral_ratio,
        sum(total_engagement)::BIGINT AS total_engagement,
        mean(total_engagement) AS avg_engagement_per_post,
        max(total_engagement) AS max_engagement,
        count() FILTER (platform = 'twitter') AS twitter_mentions,
        count() FILTER (platform = 'reddit') AS reddit_mentions,
        count() FILTER (platform = 'instagram') AS instagram_mentions,
        count(DISTINCT location_clean) AS unique_locations,
        mean(engagement_rate) AS engagement_rate
    FROM cleaned_posts
    JOIN (VALUES ('table', false), ('table', true), ('changes', true)) marts(origin, with_changes)
        USING (origin)
    GROUP BY 1, 2, 3
)
WINDOW history AS (PARTITION BY with_changes, brand_name ORDER BY date_key)
