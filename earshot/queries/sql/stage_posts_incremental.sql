-- uses: stage_posts
SELECT * FROM stage_posts
