WITH deciding AS (
    SELECT *
    FROM post_changes
    WHERE change_action IN ('INSERT', 'DELETE')
    QUALIFY change_id = max(change_id) OVER (PARTITION BY id)
)
SELECT * FROM raw_social_posts ANTI JOIN deciding USING (id)
UNION ALL
SELECT * EXCLUDE (change_id, change_action, is_update) FROM deciding WHERE change_action = 'INSERT'
