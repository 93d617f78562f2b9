-- uses: recent_brand_metrics, brand_rankings
SELECT recent_brand_metrics.*, overall_rank, rank_change,
    CASE sign(rank_change) WHEN 1 THEN '📈' WHEN -1 THEN '📉' ELSE '➡️' END AS trend_indicator
FROM recent_brand_metrics
LEFT JOIN (FROM brand_rankings WHERE ranking_date = DATE '2024-06-29') USING (brand_name)
