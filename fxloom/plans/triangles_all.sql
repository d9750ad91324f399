-- Stored a/b against every path a/v * v/b on the same date, off by 0.001% or more.
WITH d AS (
  SELECT rate_date, base_currency, quote_currency, exchange_rate,
         CAST(CAST(exchange_rate AS DECIMAL(38,8)) * 100000000 AS HUGEINT) AS t
  FROM fx_rates_daily
), x AS (
  SELECT ab.rate_date, ab.base_currency, av.quote_currency AS via_currency, ab.quote_currency,
         ab.exchange_rate AS stored_rate, ab.t AS ts, av.t AS ta, vb.t AS tb
  FROM d ab
  JOIN d av ON av.rate_date = ab.rate_date AND av.base_currency = ab.base_currency
  JOIN d vb ON vb.rate_date = ab.rate_date AND vb.base_currency = av.quote_currency AND vb.quote_currency = ab.quote_currency
  WHERE ab.base_currency <> ab.quote_currency
), y AS (
  SELECT *, CAST(CAST((2 * abs(ts * 100000000 - ta * tb) + ts) // (2 * ts) AS DECIMAL(38,0))
                 * CAST(0.000001 AS DECIMAL(38,6)) AS DECIMAL(38,6)) AS difference_pct
  FROM x
)
SELECT rate_date, base_currency, via_currency, quote_currency, stored_rate, difference_pct
FROM y WHERE difference_pct >= 0.001
