-- Days, first and last date of every pair.
SELECT base_currency, quote_currency, count(DISTINCT rate_date) AS days_available, min(rate_date) AS first_date, max(rate_date) AS last_date
FROM fx_rates_daily GROUP BY ALL
