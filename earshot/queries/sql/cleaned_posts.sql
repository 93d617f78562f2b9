-- The posts of all three origins that pass validation, in the staging columns.
-- uses: normalized_posts
SELECT * EXCLUDE (reject_reason) FROM normalized_posts WHERE reject_reason IS NULL
