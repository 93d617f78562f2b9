-- uses: recent_brand_metrics
SELECT * FROM recent_brand_metrics
