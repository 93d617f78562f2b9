-- uses: judged_replies, valid_answers
SELECT reply_id, post_seq, kind, status,
    if(kind = 'brands', NULL, sentiment_score) AS sentiment_score,
    if(kind = 'brands', NULL, sentiment_label) AS sentiment_label,
    brand_names
FROM judged_replies LEFT JOIN valid_answers USING (reply_id, post_seq, kind)
