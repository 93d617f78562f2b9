-- uses: deduplicate_posts
WITH ranked AS (
    SELECT *,
        rank() OVER (brand ORDER BY abs(sentiment_score))
            + count() OVER (brand ORDER BY abs(sentiment_score)) AS twice_intensity_rank,
        rank() OVER (brand ORDER BY total_engagement)
            + count() OVER (brand ORDER BY total_engagement) AS twice_engagement_rank
    FROM deduplicate_posts
    WHERE sentiment_score BETWEEN -1 AND 1
    WINDOW brand AS (PARTITION BY brand_mentioned)
)
SELECT brand_mentioned AS brand_name, count() AS posts,
    if(least(count(DISTINCT sentiment_score), count(DISTINCT total_engagement)) > 1,
        round(corr(sentiment_score, total_engagement), 9), NULL) AS sentiment_correlation,
    if(least(count(DISTINCT abs(sentiment_score)), count(DISTINCT total_engagement)) > 1,
        round(corr(twice_intensity_rank, twice_engagement_rank), 9), NULL) AS intensity_correlation
FROM ranked
GROUP BY 1
