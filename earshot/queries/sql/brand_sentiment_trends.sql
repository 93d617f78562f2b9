-- uses: daily_brand_sentiment
SELECT brand_name, date_key, avg_sentiment_score, total_mentions,
    lag(avg_sentiment_score) OVER history AS prev_sentiment,
    avg_sentiment_score - prev_sentiment AS sentiment_change,
    row_number() OVER same_day AS daily_rank
FROM daily_brand_sentiment
WHERE date_key >= DATE '2024-05-31'
WINDOW history AS (PARTITION BY brand_name ORDER BY date_key),
    same_day AS (
        PARTITION BY date_key ORDER BY round(avg_sentiment_score, 9) DESC NULLS FIRST, brand_name)
