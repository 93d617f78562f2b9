-- uses: daily_brand_sentiment
WITH ranked AS (
    SELECT date_key AS ranking_date, brand_name,
        rank() OVER (same_day ORDER BY round(avg_sentiment_score, 9) DESC) AS sentiment_rank,
        rank() OVER (same_day ORDER BY total_engagement DESC) AS engagement_rank,
        rank() OVER (same_day ORDER BY total_mentions DESC) AS mention_volume_rank,
        count() OVER same_day AS brands,
        sentiment_rank + engagement_rank + mention_volume_rank AS rank_sum
    FROM daily_brand_sentiment
    WINDOW same_day AS (PARTITION BY date_key)
)
SELECT ranking_date, brand_name, overall_rank, sentiment_rank, engagement_rank, mention_volume_rank,
    (3 * (brands + 1) - rank_sum) / (3 * brands) AS composite_score,
    lag(overall_rank) OVER (PARTITION BY brand_name ORDER BY ranking_date) AS previous_rank,
    previous_rank - overall_rank AS rank_change
FROM (SELECT *, rank() OVER (PARTITION BY ranking_date ORDER BY rank_sum) AS overall_rank FROM ranked)
