SELECT platform_id, platform_name, platform_type, is_active, false AS is_new FROM platform_master
UNION ALL
SELECT (SELECT coalesce(max(platform_id), 0) FROM platform_master)
        + row_number() OVER (ORDER BY name),
    name, NULL, true, true
FROM (
    SELECT lower(trim(platform, ' ')) AS name FROM raw_social_posts
    EXCEPT
    SELECT lower(trim(platform_name, ' ')) FROM platform_master
)
WHERE length(name) BETWEEN 1 AND 50
