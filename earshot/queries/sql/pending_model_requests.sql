-- uses: judged_replies
SELECT post_seq, run_date, id AS post_id, text, count(reply_id) AS attempts,
    ifnull(last(status ORDER BY reply_id), 'not_sent') AS last_status,
    last(call_error ORDER BY reply_id) AS last_error
FROM analysis_posts LEFT JOIN (FROM judged_replies WHERE kind = 'insights') USING (post_seq)
WHERE text IS NOT NULL
GROUP BY ALL
HAVING count() FILTER (status = 'valid') = 0
