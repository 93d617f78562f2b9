-- uses: judged_replies
SELECT run_date, kind, count() AS calls,
    count() FILTER (status = 'valid') AS valid_calls,
    count() FILTER (status = 'no_reply') AS failed_calls,
    count() FILTER (status = 'not_json') AS not_json_calls,
    count() FILTER (status = 'wrong_shape') AS wrong_shape_calls,
    count(DISTINCT post_seq) AS posts_asked,
    count(DISTINCT post_seq) FILTER (tries > 1) AS posts_retried,
    posts_asked - count(DISTINCT post_seq) FILTER (status = 'valid') AS posts_unanswered,
    posts_unanswered / posts_asked AS fallback_rate
FROM (SELECT *, count() OVER (PARTITION BY post_seq, kind) AS tries FROM judged_replies)
JOIN analysis_posts USING (post_seq)
GROUP BY run_date, kind
