-- uses: post_brands, brand_co_mentions
WITH RECURSIVE neighbours AS (
    SELECT unnest([brand_a, brand_b]) AS here, unnest([brand_b, brand_a]) AS there
    FROM brand_co_mentions
    WHERE shared_posts >= 2 AND shared_posts * 50 >= posts_a + posts_b - shared_posts
), reachable AS (
    SELECT DISTINCT brand AS brand_name, brand AS reached FROM post_brands
    UNION
    SELECT brand_name, there FROM reachable JOIN neighbours ON here = reached
)
SELECT brand_name, min(reached) AS group_name, count() AS group_size,
    (SELECT count() FROM neighbours WHERE here = brand_name) AS links
FROM reachable
GROUP BY brand_name
