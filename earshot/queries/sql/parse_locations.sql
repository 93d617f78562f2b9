-- uses: stage_posts, places
SELECT post_id, location_clean, country, region, city
FROM stage_posts LEFT JOIN places USING (location_clean)
