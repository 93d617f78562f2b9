-- uses: cleaned_posts
SELECT * EXCLUDE (origin, message_id) FROM cleaned_posts WHERE origin = 'changes'
