-- uses: text_scores, text_brands
SELECT post_seq, lexicon_score AS sentiment_score, lexicon_label AS sentiment_label,
    0.5::DOUBLE AS confidence, []::VARCHAR[] AS emotions, []::VARCHAR[] AS key_phrases,
    'Fallback rule-based analysis' AS reasoning, ifnull(found, []) AS brand_names,
    []::VARCHAR[] AS topics, 'unknown' AS user_intent, 'low' AS urgency,
    false AS requires_response, 'low' AS response_priority
FROM analysis_posts
JOIN text_scores USING (text)
LEFT JOIN (SELECT text, list(brand_name ORDER BY brand_id) AS found FROM text_brands GROUP BY 1)
    USING (text)
