-- uses: stage_posts
WITH brands AS (
    SELECT brand_id, brand_name, ifnull(industry, 'Unknown') AS industry,
        upper(trim(brand_name, ' ')) AS brand_mentioned
    FROM brand_master
    QUALIFY brand_id = min(brand_id) OVER (PARTITION BY brand_mentioned)
), weekly AS (
    SELECT date_trunc('week', processing_date)::DATE AS week_start, brand_id, brand_name, industry,
        count() AS mentions,
        sum(CASE sentiment_category WHEN 'positive' THEN 1 WHEN 'negative' THEN -1 ELSE 0 END) AS net
    FROM stage_posts JOIN brands USING (brand_mentioned)
    GROUP BY ALL
)
SELECT * EXCLUDE (net),
    mentions / sum(mentions) OVER peers AS share_of_voice,
    net / mentions AS net_sentiment,
    sum(net) OVER peers / sum(mentions) OVER peers AS industry_net_sentiment
FROM weekly
WINDOW peers AS (PARTITION BY week_start, industry)
