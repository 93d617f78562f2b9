-- The known brands that each distinct text names, numbered by their id.
SELECT text, brand_id, brand_name,
    row_number() OVER (PARTITION BY text ORDER BY brand_id) AS mention_number
FROM (
    SELECT text, lower(text) AS lowered
    FROM (SELECT text FROM raw_social_posts UNION SELECT text FROM analysis_posts)
)
JOIN (SELECT *, lower(brand_name) AS needle FROM brand_master WHERE is_active IS NOT false)
    ON contains(lowered, needle)
