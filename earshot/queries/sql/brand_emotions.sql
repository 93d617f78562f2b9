-- uses: brand_insights
SELECT brand_name, emotion, count() AS posts, brand_posts, count() / brand_posts AS share,
    rank() OVER (PARTITION BY brand_name ORDER BY count() DESC) AS emotion_rank
FROM (SELECT brand_name, unnest(emotion_keys) AS emotion FROM brand_insights)
JOIN (SELECT brand_name, count() AS brand_posts FROM brand_insights GROUP BY 1) USING (brand_name)
GROUP BY brand_name, emotion, brand_posts
