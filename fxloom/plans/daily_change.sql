-- EUR/NOK rows since 30 days before 2026-09-30, with the change from the previous row among them.
WITH p AS (
  SELECT rate_date, exchange_rate, LAG(exchange_rate) OVER (ORDER BY rate_date) AS previous_rate
  FROM fx_rates_daily WHERE base_currency = 'EUR' AND quote_currency = 'NOK' AND rate_date >= DATE '2026-08-31'
), t AS (
  SELECT *, CAST(CAST(exchange_rate AS DECIMAL(38,8)) * 100000000 AS HUGEINT) AS tc,
            CAST(CAST(previous_rate AS DECIMAL(38,8)) * 100000000 AS HUGEINT) AS tp FROM p
)
SELECT rate_date, exchange_rate, previous_rate,
       CAST(CAST(sign(tc - tp) * ((2 * abs(tc - tp) * 10000 + tp) // (2 * tp)) AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(38,2)) AS DECIMAL(38,2)) AS daily_change_pct
FROM t
