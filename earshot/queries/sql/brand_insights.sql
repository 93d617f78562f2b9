-- Each insight from the model once for each different brand that it names.
-- uses: batch_analyze_posts
SELECT *,
    unnest(list_distinct([nullif(upper(trim(name, ' ')), '') FOR name IN brand_names]))
        AS brand_name,
    list_distinct([nullif(lower(trim(term, ' ')), '') FOR term IN emotions]) AS emotion_keys,
    list_distinct([nullif(lower(trim(term, ' ')), '') FOR term IN topics]) AS topic_keys
FROM batch_analyze_posts
WHERE source = 'model'
