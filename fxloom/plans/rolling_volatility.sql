-- EUR/NOK's 30 newest rows with the population deviation of the last 30 rows (6 places).
WITH t AS (
  SELECT rate_date, base_currency, quote_currency, exchange_rate,
         CAST(CAST(exchange_rate AS DECIMAL(38,8)) * 100000000 AS HUGEINT) AS t
  FROM fx_rates_daily WHERE base_currency = 'EUR' AND quote_currency = 'NOK'
), w AS (
  SELECT *, CAST(COUNT(*) OVER w AS HUGEINT) AS n, SUM(t) OVER w AS s1, SUM(t * t) OVER w AS s2
  FROM t WINDOW w AS (ORDER BY rate_date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
), mm AS (
  SELECT *, n * s2 - s1 * s1 AS m, n * 100 AS d FROM w
), rr AS (
  SELECT *, CAST(floor(sqrt(CAST(m AS DOUBLE)) / CAST(d AS DOUBLE) + 0.5) AS HUGEINT) AS r0 FROM mm
)
SELECT rate_date, base_currency, quote_currency, exchange_rate,
       CAST(CAST(CASE WHEN r0 > 0 AND 4 * m < (2 * r0 - 1) * (2 * r0 - 1) * d * d THEN r0 - 1
                      WHEN 4 * m >= (2 * r0 + 1) * (2 * r0 + 1) * d * d THEN r0 + 1
                      ELSE r0 END AS DECIMAL(38,0)) * CAST(0.000001 AS DECIMAL(38,6)) AS DECIMAL(38,6)) AS rolling_30d_stddev
FROM rr ORDER BY rate_date DESC LIMIT 30
