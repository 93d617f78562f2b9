-- uses: analyses
SELECT post_seq, source, sentiment_score, sentiment_label, confidence, emotions, key_phrases,
    reasoning
FROM analyses
WHERE kind = 'sentiment'
