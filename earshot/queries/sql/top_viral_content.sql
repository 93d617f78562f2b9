-- uses: viral_content
SELECT * EXCLUDE (content_id, sentiment_score, post_date), post_date
FROM viral_content
WHERE engagement_rank <= 5
