SELECT poll_time, count(DISTINCT execution_id) AS failed_runs,
    'Pipeline failure alert: A pipeline execution has failed' AS message
FROM (
    SELECT *, unnest(range(execution_date::TIMESTAMP, execution_date + INTERVAL 1 DAY,
        INTERVAL 5 MINUTE)) AS poll_time
    FROM execution_log
    WHERE status = 'FAILED'
)
WHERE created_at BETWEEN poll_time - INTERVAL 10 MINUTE AND poll_time
GROUP BY poll_time
