-- Each date's clean legs, EUR at 1.0, as one list sorted by currency.
WITH legs AS (
  SELECT rate_date, upper(trim(base_currency)) AS b, upper(trim(quote_currency)) AS q, exchange_rate, seq FROM rate_legs
), clean AS (
  SELECT rate_date, q AS currency, arg_max(exchange_rate, seq) AS rate FROM legs
  WHERE b = 'EUR' AND q <> 'EUR' AND q IN (SELECT upper(trim(currency_code)) FROM currency_codes)
    AND exchange_rate IS NOT NULL AND NOT isnan(exchange_rate) AND exchange_rate > 0 AND exchange_rate < 1e10 AND rate_date IS NOT NULL
  GROUP BY rate_date, q
), withpivot AS (
  SELECT * FROM clean UNION ALL SELECT DISTINCT rate_date, 'EUR', 1.0 FROM clean
)
SELECT rate_date, list({'currency': currency, 'rate': rate} ORDER BY currency) AS legs FROM withpivot GROUP BY rate_date
