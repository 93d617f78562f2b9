-- uses: model_brand_mentions
WITH first_mentions AS (
    SELECT *, upper(trim(brand_name, ' ')) AS name
    FROM model_brand_mentions
    WHERE source = 'model' AND name <> ''
    QUALIFY mention_number = min(mention_number) OVER (PARTITION BY post_seq, name)
)
SELECT run_date, name AS brand_name, count() AS mentions,
    count() FILTER (purchase_intent = 'high') AS high_intent,
    count() FILTER (purchase_intent = 'medium') AS medium_intent,
    count() FILTER (purchase_intent = 'low') AS low_intent,
    count() FILTER (purchase_intent = 'none') AS no_intent,
    mentions - high_intent - medium_intent - low_intent - no_intent AS other_intent,
    mean(CASE sentiment_towards_brand WHEN 'positive' THEN 1 WHEN 'negative' THEN -1 ELSE 0 END)
        AS net_stance
FROM first_mentions JOIN analysis_posts USING (post_seq)
GROUP BY 1, 2
