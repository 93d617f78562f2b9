-- uses: stage_posts, places
SELECT brand_mentioned AS brand_name,
    ['world', 'country', 'region', 'city'][depth + 1] AS geo_level,
    if(depth >= 1, ifnull(upper(country), '?'), '') AS country,
    if(depth >= 2, ifnull(upper(region), '?'), '') AS region,
    if(depth >= 3, ifnull(upper(city), '?'), '') AS city,
    count() AS mentions_count,
    mean(sentiment_score) AS avg_sentiment,
    sum(total_engagement)::BIGINT AS total_engagement
FROM (SELECT *, unnest(range(4)) AS depth FROM stage_posts LEFT JOIN places USING (location_clean))
GROUP BY 1, 2, 3, 4, 5
