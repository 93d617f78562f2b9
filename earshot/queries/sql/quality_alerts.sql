-- uses: data_quality_metrics
SELECT check_date AS alert_date, 'Data quality alert: Quality checks failed for today' AS message
FROM data_quality_metrics
WHERE quality_status = 'FAIL'
