-- The 20 newest run-log events.
SELECT execution_date, pipeline_step, status, rows_processed, duration_seconds, error_message FROM execution_log
ORDER BY execution_date DESC, pipeline_step, status, rows_processed LIMIT 20
