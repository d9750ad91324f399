-- The 20 newest calendar days without an EUR/NOK row.
WITH spine AS (
  SELECT CAST(unnest(generate_series(min(rate_date), max(rate_date), INTERVAL 1 DAY)) AS DATE) AS check_date FROM fx_rates_daily
)
SELECT check_date, CAST(0 AS BIGINT) AS records_found, dayname(check_date) AS day_of_week
FROM spine
WHERE check_date NOT IN (SELECT rate_date FROM fx_rates_daily WHERE base_currency = 'EUR' AND quote_currency = 'NOK')
ORDER BY check_date DESC LIMIT 20
