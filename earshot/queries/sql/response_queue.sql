-- uses: action_items
WITH queued AS (
    SELECT ifnull(upper(trim(brand, ' ')), '') AS brand_name, post_id, post_seq, priority, urgency,
        (SELECT greatest(ifnull(max(user_followers), 0), 0) FROM raw_social_posts WHERE id = post_id)
            AS followers
    FROM action_items JOIN analysis_posts USING (post_seq)
    QUALIFY post_seq = max(post_seq) OVER (PARTITION BY post_id)
)
SELECT brand_name,
    row_number() OVER (
        PARTITION BY brand_name
        ORDER BY list_position(['high', 'medium', 'low'], priority) NULLS LAST,
            list_position(['high', 'medium', 'low'], urgency) NULLS LAST, followers DESC, post_seq
    ) AS queue_position,
    * EXCLUDE (brand_name)
FROM queued
