SELECT * FROM main.raw_social_posts
UNION ALL BY NAME
SELECT * FROM searched_posts
