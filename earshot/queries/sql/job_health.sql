-- uses: current_executions
SELECT job_name, date_trunc('month', execution_date)::DATE AS month_start,
    count() AS runs,
    count() FILTER (status = 'SUCCESS') AS succeeded,
    count() FILTER (status = 'FAILED') AS failed,
    count() FILTER (status = 'RUNNING') AS running,
    count() FILTER (attempts > 1) AS retried,
    sum(if(status = 'SUCCESS', records_processed, 0))::BIGINT AS records,
    list(took ORDER BY took)[(count(took) * 95 + 99) // 100] AS p95_seconds,
    list_max([length(streak) FOR streak IN string_split(string_agg(
        if(status = 'FAILED', 'x', '.'), '' ORDER BY start_time NULLS FIRST, execution_id), '.')
    ]) AS longest_failure_streak
FROM (SELECT *, if(status = 'SUCCESS', duration_seconds, NULL) AS took FROM current_executions)
WHERE job_name IS NOT NULL AND execution_date IS NOT NULL
GROUP BY 1, 2
