-- uses: cleaned_posts
SELECT * EXCLUDE (origin, message_id, change_id) FROM cleaned_posts WHERE origin = 'table'
