-- uses: text_brands
SELECT id, mention_number, brand_id, brand_name, text AS context,
    'unknown' AS sentiment_towards_brand, 'unknown' AS purchase_intent
FROM raw_social_posts JOIN text_brands USING (text)
