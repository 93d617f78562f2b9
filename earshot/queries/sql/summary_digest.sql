-- uses: daily_model_analysis, listed_items
WITH lists AS (
    SELECT run_date,
        list(item ORDER BY times DESC, first_seen) FILTER (sort = 'brand') AS all_brands,
        list(item ORDER BY times DESC, first_seen) FILTER (sort = 'topic') AS all_topics
    FROM (
        SELECT run_date, sort, item, count() AS times, min(seen) AS first_seen
        FROM listed_items
        GROUP BY ALL
    )
    GROUP BY run_date
)
SELECT run_date, total_analyzed AS total_posts, positive, negative, neutral, high_priority,
    ifnull(len(all_brands), 0) AS brand_count,
    ifnull(all_brands[:10], []) AS brands,
    ifnull(all_topics[:10], []) AS common_topics
FROM daily_model_analysis LEFT JOIN lists USING (run_date)
