SELECT execution_id, start_time, min(job_name) AS job_name,
    start_time + INTERVAL 1 HOUR AS deadline, min(end_time) AS ended_at
FROM execution_log
WHERE deadline <= TIMESTAMP '2024-07-01 00:00:00'
GROUP BY execution_id, start_time
HAVING bool_or(status = 'RUNNING') AND (ended_at <= deadline) IS NOT TRUE
