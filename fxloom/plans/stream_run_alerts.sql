-- One alert per distinct failed run-log event.
SELECT execution_date, pipeline_step,
       CASE WHEN error_message IS NOT NULL THEN trim(regexp_extract(error_message, '^([^\r\n]*)', 1)) END AS error_head
FROM (SELECT DISTINCT * FROM execution_log WHERE status = 'failed')
