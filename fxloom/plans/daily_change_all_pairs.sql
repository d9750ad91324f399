-- Every stored rate with the previous rate of its pair and the change in percent (2 places).
WITH p AS (
  SELECT rate_date, base_currency, quote_currency, exchange_rate,
         LAG(exchange_rate) OVER (PARTITION BY base_currency, quote_currency ORDER BY rate_date) AS previous_rate
  FROM fx_rates_daily
), t AS (
  SELECT *, CAST(CAST(exchange_rate AS DECIMAL(38,8)) * 100000000 AS HUGEINT) AS tc,
            CAST(CAST(previous_rate AS DECIMAL(38,8)) * 100000000 AS HUGEINT) AS tp
  FROM p
)
SELECT rate_date, base_currency, quote_currency, exchange_rate, previous_rate,
       CAST(CAST(sign(tc - tp) * ((2 * abs(tc - tp) * 10000 + tp) // (2 * tp)) AS DECIMAL(38,0))
            * CAST(0.01 AS DECIMAL(38,2)) AS DECIMAL(38,2)) AS daily_change_pct
FROM t
