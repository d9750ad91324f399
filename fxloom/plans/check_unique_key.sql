-- Raw-leg keys (codes normalised) held by more than one row.
SELECT rate_date, upper(trim(base_currency)) AS base_currency, upper(trim(quote_currency)) AS quote_currency,
       count(*) AS row_count, count(DISTINCT exchange_rate) AS distinct_rates
FROM rate_legs GROUP BY ALL HAVING count(*) > 1
