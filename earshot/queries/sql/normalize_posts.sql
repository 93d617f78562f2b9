-- uses: normalized_posts
SELECT * EXCLUDE (origin, message_id, change_id) FROM normalized_posts WHERE origin = 'table'
