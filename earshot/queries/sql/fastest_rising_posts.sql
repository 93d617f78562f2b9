-- uses: judged_posts
WITH sightings AS (
    SELECT id, processing_timestamp AS seen, upper(trim(brand_mentioned, ' ')) AS brand,
        list_sum([0, retweets, likes, replies, upvotes, comments])::BIGINT AS reactions
    FROM judged_posts
    WHERE origin = 'table' AND reject_reason IS NULL AND ingestion_date >= '2024-06-23'
        AND processing_timestamp IS NOT NULL
), growth AS (
    SELECT last(brand ORDER BY seen, reactions, brand) AS brand_name, id AS post_id,
        last(reactions ORDER BY seen, reactions) AS total_engagement,
        total_engagement - first(reactions ORDER BY seen, reactions) AS gain,
        (epoch_us(max(seen)) - epoch_us(min(seen))) / 1e6 / 3600 AS hours
    FROM sightings
    GROUP BY id
)
SELECT *, gain / hours AS gain_per_hour,
    row_number() OVER (PARTITION BY brand_name ORDER BY gain / hours DESC, post_id) AS rise_rank
FROM growth
WHERE gain > 0 AND hours > 0
QUALIFY rise_rank <= 5
