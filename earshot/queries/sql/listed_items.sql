-- Every brand and topic of the insights, numbered in the order in which they were seen.
-- uses: batch_analyze_posts
SELECT *, row_number() OVER (ORDER BY post_seq, place) AS seen
FROM (
    SELECT 'brand' AS sort, run_date, post_seq, unnest(brand_names) AS item,
        generate_subscripts(brand_names, 1) AS place
    FROM batch_analyze_posts
    UNION ALL
    SELECT 'topic', run_date, post_seq, unnest(topics), generate_subscripts(topics, 1)
    FROM batch_analyze_posts
)
