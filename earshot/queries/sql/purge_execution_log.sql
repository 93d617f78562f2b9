SELECT * FROM execution_log WHERE (created_at < TIMESTAMP '2023-07-01 03:00:00') IS NOT TRUE
