-- The mean and deviation of the brands whose finite scores of the past 30 days vary.
-- uses: deduplicate_posts
SELECT brand_mentioned, mean(sentiment_score) AS centre, stddev_samp(sentiment_score) AS deviation
FROM deduplicate_posts
WHERE processing_date >= DATE '2024-05-31' AND isfinite(sentiment_score)
GROUP BY ALL
HAVING count(DISTINCT sentiment_score) > 1
