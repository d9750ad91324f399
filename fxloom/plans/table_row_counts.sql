-- Row counts of the dimension, both facts (the YTD fact has one row per daily row) and the run log.
SELECT 'currency_codes' AS table_name, count(*) AS row_count FROM currency_codes
UNION ALL SELECT 'fx_rates_daily', count(*) FROM fx_rates_daily
UNION ALL SELECT 'fx_rates_ytd', count(*) FROM fx_rates_daily
UNION ALL SELECT 'execution_log', count(*) FROM execution_log
