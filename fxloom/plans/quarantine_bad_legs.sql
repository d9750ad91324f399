-- Raw legs that may not enter the cross-rate step, with the first failing reason.
WITH t AS (
  SELECT *, upper(trim(base_currency)) AS b, upper(trim(quote_currency)) AS q FROM rate_legs
), r AS (
  SELECT rate_date, base_currency, quote_currency, exchange_rate, seq,
         CASE WHEN b IS DISTINCT FROM 'EUR' THEN 'bad_base'
              WHEN q = 'EUR' THEN 'pivot_quote'
              WHEN NOT EXISTS (SELECT 1 FROM currency_codes WHERE upper(trim(currency_code)) = q) THEN 'unknown_quote'
              WHEN exchange_rate IS NULL THEN 'null_rate'
              WHEN isnan(exchange_rate) OR exchange_rate <= 0 THEN 'bad_rate'
              WHEN exchange_rate >= 1e10 THEN 'out_of_range' END AS reason
  FROM t
)
SELECT * FROM r WHERE reason IS NOT NULL
