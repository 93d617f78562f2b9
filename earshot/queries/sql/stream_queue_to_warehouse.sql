-- rerun: streamed = ranked_days with posts_with_queue as raw_social_posts
SELECT * FROM streamed
