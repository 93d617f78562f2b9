-- uses: cleaned_posts
SELECT brand_mentioned AS brand_name,
    row_number() OVER (PARTITION BY brand_mentioned ORDER BY max(total_engagement) DESC, post_id)
        AS engagement_rank,
    post_id, max(total_engagement) AS total_engagement
FROM cleaned_posts
WHERE origin = 'queue'
GROUP BY brand_mentioned, post_id
QUALIFY engagement_rank <= 5
