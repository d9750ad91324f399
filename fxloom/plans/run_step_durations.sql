-- Durations of distinct successful run-log events per step.
WITH d AS (SELECT DISTINCT * FROM execution_log WHERE status = 'success' AND duration_seconds IS NOT NULL)
SELECT pipeline_step, count(*) AS runs,
       CAST(CAST((2 * sum(CAST(duration_seconds AS HUGEINT)) * 100 + count(*)) // (2 * count(*)) AS DECIMAL(38,0))
            * CAST(0.01 AS DECIMAL(38,2)) AS DECIMAL(20,2)) AS avg_seconds,
       max(duration_seconds) AS max_seconds, sum(rows_processed) AS total_rows
FROM d GROUP BY pipeline_step
