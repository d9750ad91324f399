-- Date range, distinct dates and pairs of both facts.
SELECT 'fx_rates_daily' AS table_name, min(rate_date) AS oldest_date, max(rate_date) AS latest_date,
       count(DISTINCT rate_date) AS unique_dates, count(DISTINCT (base_currency, quote_currency)) AS unique_pairs FROM fx_rates_daily
UNION ALL
SELECT 'fx_rates_ytd', min(rate_date), max(rate_date), count(DISTINCT rate_date), count(DISTINCT (base_currency, quote_currency)) FROM fx_rates_daily
