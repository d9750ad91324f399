-- Pairs whose newest rate is older than the table's newest date.
WITH last AS (SELECT base_currency, quote_currency, max(rate_date) AS last_date FROM fx_rates_daily GROUP BY ALL)
SELECT base_currency, quote_currency, last_date, CAST(date_diff('day', last_date, (SELECT max(rate_date) FROM fx_rates_daily)) AS INTEGER) AS days_behind
FROM last WHERE last_date < (SELECT max(rate_date) FROM fx_rates_daily)
