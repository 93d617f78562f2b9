-- uses: stage_posts
SELECT *
FROM stage_posts
QUALIFY row_number() OVER (
    PARTITION BY post_id
    ORDER BY processing_date DESC, total_engagement DESC, post_text DESC, brand_mentioned DESC,
        post_timestamp DESC, user_id DESC NULLS LAST, user_followers DESC, platform DESC,
        location_clean DESC NULLS LAST, language_code DESC, is_verified_user DESC,
        engagement_rate DESC, sentiment_score DESC NULLS LAST) = 1
