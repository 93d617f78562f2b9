-- What both rule scorers make of each distinct text.
SELECT text,
    if(praise + blame = 0, 0, (praise - blame) / (praise + blame)) AS lexicon_score,
    if(abs(lexicon_score) > 0.2, if(lexicon_score > 0, 'positive', 'negative'), 'neutral')
        AS lexicon_label,
    CASE
        WHEN regexp_matches(lower(text), 'great|love|amazing|excellent') THEN 'positive'
        WHEN regexp_matches(lower(text), 'terrible|bad|hate|worst') THEN 'negative'
        ELSE 'neutral'
    END AS keyword_label
FROM (
    SELECT text,
        len([word FOR word IN ['good', 'great', 'love', 'excellent', 'amazing', 'fantastic']
            IF contains(lower(text), word)]) AS praise,
        len([word FOR word IN ['bad', 'hate', 'terrible', 'awful', 'poor', 'worst']
            IF contains(lower(text), word)]) AS blame
    FROM (SELECT text FROM raw_social_posts UNION SELECT text FROM analysis_posts)
)
