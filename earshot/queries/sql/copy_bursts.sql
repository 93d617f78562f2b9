-- uses: posts_in_runs
SELECT wording, first_posted,
    max(post_timestamp) AS last_posted,
    first(post_id ORDER BY post_timestamp, post_id) AS first_post_id,
    count() AS posts,
    count(DISTINCT user_id) AS authors,
    mean(score) AS avg_sentiment,
    sum(total_engagement)::BIGINT AS total_engagement
FROM posts_in_runs
WHERE in_burst
GROUP BY 1, 2
