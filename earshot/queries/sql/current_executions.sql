SELECT * REPLACE (
        floor((epoch_us(end_time) - epoch_us(start_time)) / 1e6)::BIGINT AS duration_seconds,
        ifnull(records_processed, 0) AS records_processed),
    count(DISTINCT start_time) OVER (PARTITION BY execution_id) AS attempts
FROM execution_log entry
QUALIFY row_number() OVER (
    PARTITION BY execution_id
    ORDER BY start_time DESC, end_time DESC, created_at DESC, status DESC,
        entry.records_processed DESC, error_message DESC, job_name DESC, execution_date DESC) = 1
