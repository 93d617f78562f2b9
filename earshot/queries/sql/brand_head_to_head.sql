-- uses: model_brand_mentions
SELECT if(praised, name, rival) AS winner, if(praised, rival, name) AS loser, count() AS wins
FROM (
    SELECT sentiment_towards_brand = 'positive' AS praised, upper(trim(brand_name, ' ')) AS name,
        unnest(list_distinct([upper(trim(other, ' ')) FOR other IN comparison_with])) AS rival
    FROM model_brand_mentions
    WHERE source = 'model' AND sentiment_towards_brand IN ('positive', 'negative')
)
WHERE name <> '' AND rival NOT IN ('', name)
GROUP BY 1, 2
