WITH stored AS (
    SELECT row_number() OVER (ORDER BY name) AS id, name
    FROM (SELECT DISTINCT lower(trim(platform, ' ')) AS name FROM raw_social_posts)
    WHERE length(name) BETWEEN 1 AND 50
), submitted AS (
    SELECT place, lower(trim(given, ' ')) AS name, kind, active
    FROM (
        SELECT [0, place] AS place, given, kind, NULL AS active
        FROM (VALUES (1, 'twitter', 'social_media'), (2, 'reddit', 'forum'),
            (3, 'instagram', 'social_media'), (4, 'facebook', 'social_media'),
            (5, 'linkedin', 'professional_network'), (6, 'youtube', 'video_platform'),
            (7, 'tiktok', 'social_media')) standard(place, given, kind)
        UNION ALL
        SELECT [1, platform_id], platform_name, platform_type, is_active FROM platform_master
    )
    WHERE length(name) BETWEEN 1 AND 50
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY place DESC) = 1
)
SELECT row_number() OVER (ORDER BY id NULLS LAST, place) AS platform_id, name AS platform_name,
    kind AS platform_type, coalesce(active, true) AS is_active,
    CASE WHEN id IS NULL THEN 'inserted'
        WHEN kind IS NOT NULL OR NOT active THEN 'updated' ELSE 'unchanged' END AS merge_action
FROM stored FULL JOIN submitted USING (name)
