-- Each pair's deepest fall from a peak to a later trough, and the first date back at the peak's rate.
WITH d AS (
  SELECT *, CAST(CAST(exchange_rate AS DECIMAL(38,8)) * 100000000 AS HUGEINT) AS t FROM fx_rates_daily WHERE exchange_rate > 0
), m AS (
  SELECT *, max(t) OVER (PARTITION BY base_currency, quote_currency ORDER BY rate_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS p FROM d
), f AS (
  SELECT *, row_number() OVER (PARTITION BY base_currency, quote_currency ORDER BY CAST(t AS DOUBLE) / CAST(p AS DOUBLE), rate_date) AS k FROM m WHERE t < p
)
SELECT base_currency, quote_currency,
       (SELECT max(rate_date) FROM d WHERE d.base_currency = f.base_currency AND d.quote_currency = f.quote_currency AND d.t = f.p AND d.rate_date < f.rate_date) AS peak_date,
       CAST(CAST(p AS DECIMAL(18,0)) * CAST(0.00000001 AS DECIMAL(8,8)) AS DECIMAL(18,8)) AS peak_rate,
       rate_date AS trough_date, exchange_rate AS trough_rate,
       CAST(CAST((2 * (p - t) * 1000000 + p) // (2 * p) AS DECIMAL(18,0)) * CAST(0.0001 AS DECIMAL(4,4)) AS DECIMAL(10,4)) AS fall_pct,
       (SELECT min(rate_date) FROM d WHERE d.base_currency = f.base_currency AND d.quote_currency = f.quote_currency AND d.t >= f.p AND d.rate_date > f.rate_date) AS recovered_date
FROM f WHERE k = 1
