-- uses: stage_posts, places
SELECT replace(replace(brand_mentioned, '\', '\\'), '|', '\|') || '|' || location_clean
        AS location_key,
    brand_mentioned AS brand_name, location_clean AS location, country, region, city,
    processing_date AS date_key,
    count() AS mentions_count,
    mean(sentiment_score) AS avg_sentiment,
    sum(total_engagement)::BIGINT AS total_engagement,
    first(sentiment_category ORDER BY alike DESC, sentiment_category) AS sentiment_category_dominant
FROM (
    SELECT *, count() OVER (
        PARTITION BY processing_date, brand_mentioned, location_clean, sentiment_category) AS alike
    FROM stage_posts JOIN places USING (location_clean)
)
GROUP BY ALL
