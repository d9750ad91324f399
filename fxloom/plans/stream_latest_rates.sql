-- Each currency's newest clean EUR leg.
WITH legs AS (
  SELECT rate_date, upper(trim(base_currency)) AS b, upper(trim(quote_currency)) AS q, exchange_rate, seq FROM rate_legs
), clean AS (
  SELECT rate_date, q AS quote_currency, arg_max(exchange_rate, seq) AS exchange_rate FROM legs
  WHERE b = 'EUR' AND q <> 'EUR' AND q IN (SELECT upper(trim(currency_code)) FROM currency_codes)
    AND exchange_rate IS NOT NULL AND NOT isnan(exchange_rate) AND exchange_rate > 0 AND exchange_rate < 1e10 AND rate_date IS NOT NULL
  GROUP BY rate_date, q
)
SELECT quote_currency, max(rate_date) AS rate_date, arg_max(exchange_rate, rate_date) AS exchange_rate FROM clean GROUP BY quote_currency
