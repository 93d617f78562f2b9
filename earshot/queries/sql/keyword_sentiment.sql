-- uses: text_scores
SELECT post_seq, text, brand, ifnull(keyword_label, 'neutral') AS sentiment,
    CASE sentiment WHEN 'positive' THEN 0.8 WHEN 'negative' THEN -0.8 ELSE 0 END::DOUBLE AS score
FROM analysis_posts LEFT JOIN text_scores USING (text)
