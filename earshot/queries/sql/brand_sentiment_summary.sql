-- uses: daily_brand_sentiment
SELECT brand_id, master.brand_name, industry, date_key, total_mentions, avg_sentiment_score,
    positive_ratio, negative_ratio, total_engagement, sentiment_trend,
    ['Very Negative', 'Negative', 'Neutral', 'Positive', 'Very Positive'][
        1 + len([edge FOR edge IN [-0.3, -0.1, 0.1, 0.3] IF round(avg_sentiment_score, 9) > edge])
    ] AS sentiment_label
FROM brand_master master
JOIN daily_brand_sentiment daily ON daily.brand_name = upper(trim(master.brand_name, ' '))
WHERE date_key >= DATE '2024-05-31'
