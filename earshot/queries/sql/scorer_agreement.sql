-- uses: batch_analyze_posts, text_scores
SELECT sentiment_label AS model_label, lexicon_label, keyword_label, count() AS posts,
    count() / sum(count()) OVER (PARTITION BY sentiment_label) AS share,
    mean(confidence) FILTER (confidence BETWEEN 0 AND 1) AS avg_confidence
FROM batch_analyze_posts JOIN text_scores ON text = original_text
WHERE source = 'model'
GROUP BY 1, 2, 3
