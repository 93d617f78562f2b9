-- uses: stage_posts
WITH known AS (
    SELECT upper(trim(brand_name, ' ')) AS name, lower(brand_name) AS needle
    FROM brand_master
    WHERE is_active IS NOT false
), named AS (
    SELECT post_text, list(name) AS names
    FROM (SELECT DISTINCT post_text, lower(post_text) AS lowered FROM stage_posts)
    JOIN known ON contains(lowered, needle)
    GROUP BY 1
)
SELECT brand_mentioned AS brand_name, count() AS posts,
    count() FILTER (list_contains(names, brand_mentioned)) AS naming_it,
    count(names) - naming_it AS naming_others,
    posts - count(names) AS naming_none,
    naming_it / posts AS agreement
FROM stage_posts LEFT JOIN named USING (post_text)
WHERE brand_mentioned IN (SELECT name FROM known)
GROUP BY 1
