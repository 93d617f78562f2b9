-- uses: platform_metrics
SELECT *,
    rank() OVER (PARTITION BY platform ORDER BY round(avg_sentiment, 9) DESC NULLS FIRST)
        AS sentiment_rank_on_platform,
    rank() OVER (PARTITION BY brand_mentioned ORDER BY round(avg_sentiment, 9) DESC NULLS FIRST)
        AS platform_rank_for_brand
FROM platform_metrics
