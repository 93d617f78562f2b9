-- uses: posts_in_runs
SELECT brand_name,
    sum(copies)::BIGINT AS posts,
    count() FILTER (in_burst) AS bursts,
    count() AS voices,
    sum(total) / nullif(sum(scored), 0) AS avg_sentiment,
    mean(voice) AS adjusted_sentiment,
    avg_sentiment - adjusted_sentiment AS copy_effect
FROM (
    SELECT brand_mentioned AS brand_name, in_burst,
        count() AS copies, count(score) AS scored, sum(score) AS total, mean(score) AS voice
    FROM posts_in_runs
    GROUP BY 1, 2, wording, first_posted, CASE WHEN NOT in_burst THEN post_id END)
GROUP BY 1
