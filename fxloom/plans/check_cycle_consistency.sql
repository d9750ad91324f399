-- Triangles EUR -> b -> c -> EUR whose exact product is off 1 by 0.001% or more.
WITH d AS (
  SELECT rate_date, base_currency, quote_currency,
         CAST(CAST(exchange_rate AS DECIMAL(38,8)) * 100000000 AS HUGEINT) AS t
  FROM fx_rates_daily
), x AS (
  SELECT e.rate_date, e.quote_currency AS via_1, m.quote_currency AS via_2,
         CAST(e.t AS HUGEINT) * m.t * c.t AS p
  FROM d e
  JOIN d m ON m.rate_date = e.rate_date AND m.base_currency = e.quote_currency AND m.quote_currency <> 'EUR'
  JOIN d c ON c.rate_date = e.rate_date AND c.base_currency = m.quote_currency AND c.quote_currency = 'EUR'
  WHERE e.base_currency = 'EUR' AND e.quote_currency <> 'EUR'
)
SELECT rate_date, via_1, via_2, CAST(p AS DOUBLE) / 1e24 AS product,
       CAST(abs(p - CAST('1000000000000000000000000' AS HUGEINT)) AS DOUBLE) / 1e22 AS error_pct
FROM x
WHERE abs(p - CAST('1000000000000000000000000' AS HUGEINT)) >= CAST('10000000000000000000' AS HUGEINT)
