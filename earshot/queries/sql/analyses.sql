-- For each post and kind of request, the model's latest valid answer or else that of the rules.
-- uses: valid_answers, rule_insights
WITH candidates AS (
    SELECT 'model' AS source, * EXCLUDE (reply_id, is_latest) FROM valid_answers WHERE is_latest
    UNION ALL BY NAME
    SELECT 'rules' AS source, unnest(['sentiment', 'brands', 'insights']) AS kind, rule_insights.*,
        [{
            brand_name: name, context: text, sentiment_towards_brand: 'unknown',
            comparison_with: []::VARCHAR[], purchase_intent: 'unknown'
        } FOR name IN brand_names] AS brands
    FROM rule_insights JOIN analysis_posts USING (post_seq)
    UNION ALL BY NAME
    SELECT 'error' AS source, unnest(['sentiment', 'brands', 'insights']) AS kind, post_seq
    FROM analysis_posts
)
SELECT post_seq, run_date, id AS post_id, platform, text AS original_text,
    candidates.* EXCLUDE (post_seq)
FROM analysis_posts JOIN candidates USING (post_seq)
QUALIFY row_number() OVER (
    PARTITION BY post_seq, kind ORDER BY list_position(['model', 'rules', 'error'], source)) = 1
