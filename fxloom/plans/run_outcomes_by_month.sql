-- Run-log outcomes per UTC month and step, identical events counted once.
WITH d AS (SELECT DISTINCT * FROM execution_log)
SELECT CAST(date_trunc('month', timezone('UTC', execution_date)) AS DATE) AS month, pipeline_step,
       count(*) FILTER (WHERE status = 'running') AS running_rows,
       count(*) FILTER (WHERE status = 'success') AS success_rows,
       count(*) FILTER (WHERE status = 'failed') AS failed_rows
FROM d GROUP BY ALL
