-- uses: deduplicate_posts
WITH RECURSIVE remaining AS (
    SELECT brand_mentioned AS brand_name, count() AS posts, 0::BIGINT AS rounds,
        list(sentiment_score) AS scores
    FROM deduplicate_posts
    WHERE isfinite(sentiment_score)
    GROUP BY 1
    UNION ALL
    SELECT brand_name, posts, rounds + 1,
        [score FOR score IN scores IF abs(round((score - centre) / deviation, 9)) < 3] AS kept
    FROM (SELECT *, list_avg(scores) AS centre, list_stddev_samp(scores) AS deviation FROM remaining)
    WHERE list_min(scores) < list_max(scores) AND len(kept) < len(scores)
)
SELECT brand_name, posts, len(scores) AS kept_posts, rounds,
    list_avg(scores) AS baseline_mean, list_stddev_samp(scores) AS baseline_deviation
FROM remaining
QUALIFY rounds = max(rounds) OVER (PARTITION BY brand_name)
