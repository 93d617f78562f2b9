-- uses: keyword_sentiment
SELECT run_date, 'Basic Analysis' AS analysis_type, count() AS total_analyzed,
    count() FILTER (sentiment = 'positive') AS positive,
    count() FILTER (sentiment = 'negative') AS negative,
    count() FILTER (sentiment = 'neutral') AS neutral,
    format('Analyzed {} posts using Basic Analysis', count()) AS summary
FROM analysis_posts JOIN keyword_sentiment USING (post_seq)
GROUP BY run_date
