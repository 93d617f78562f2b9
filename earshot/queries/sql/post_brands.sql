-- Each post once for each brand that any of its versions names, with the brand's posts.
-- uses: rule_brand_mentions
SELECT *, count() OVER (PARTITION BY brand) AS posts
FROM (SELECT DISTINCT id, upper(trim(brand_name, ' ')) AS brand FROM rule_brand_mentions)
