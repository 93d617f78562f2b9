-- uses: batch_analyze_posts
SELECT run_date, 'AI Analysis' AS analysis_type, count() AS total_analyzed,
    count() FILTER (response_priority = 'high') AS high_priority,
    count() FILTER (requires_response) AS requires_response,
    count() FILTER (sentiment_label = 'positive') AS positive,
    count() FILTER (sentiment_label = 'negative') AS negative,
    count() FILTER (sentiment_label = 'neutral') AS neutral,
    format('Analyzed {} posts using AI Analysis', count()) AS summary
FROM batch_analyze_posts
GROUP BY run_date
