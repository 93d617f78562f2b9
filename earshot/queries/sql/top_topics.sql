-- uses: listed_items
SELECT row_number() OVER (ORDER BY count() DESC, min(seen)) AS topic_rank, item AS topic,
    count() AS occurrences
FROM listed_items
WHERE sort = 'topic'
GROUP BY item
QUALIFY topic_rank <= 10
