-- uses: daily_brand_sentiment
SELECT * FROM daily_brand_sentiment WHERE date_key IN (DATE '2024-06-29', DATE '2024-06-30')
