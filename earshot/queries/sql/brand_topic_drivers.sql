-- uses: brand_insights
SELECT brand_name, topic,
    count() FILTER (topic IN topic_keys) AS posts,
    count() FILTER (topic IN topic_keys AND user_intent = 'complaint') AS complaints,
    round(mean(sentiment_score) FILTER (topic IN topic_keys), 9) AS avg_sentiment,
    round(mean(sentiment_score) FILTER (topic NOT IN topic_keys), 9) AS other_avg_sentiment
FROM (SELECT DISTINCT brand_name, unnest(topic_keys) AS topic FROM brand_insights)
JOIN brand_insights USING (brand_name)
WHERE sentiment_score BETWEEN -1 AND 1
GROUP BY 1, 2
HAVING posts > 0
