-- uses: brand_days
-- rerun: restated = brand_days with apply_post_changes as raw_social_posts
SELECT *
FROM (
    SELECT date_key, brand_name, total_mentions AS mentions_before, overall_rank AS rank_before
    FROM brand_days
)
FULL JOIN restated USING (date_key, brand_name)
