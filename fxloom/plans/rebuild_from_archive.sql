-- Both facts rebuilt from the whole archive: each cross rate with its running YTD metrics.
WITH pairs AS (
WITH clean AS (
  SELECT rate_date, quote_currency AS currency, exchange_rate AS rate FROM (
WITH p AS (
  SELECT DISTINCT * FROM rate_payloads
), ok AS (
  SELECT * FROM p
  WHERE http_status = 200 AND json_valid(body) AND json_type(body, '$.rates') = 'OBJECT'
    AND json_array_length(json_keys(body, '$.rates')) > 0
    AND upper(trim(body ->> '$.base')) = 'EUR'
), days AS (
  SELECT ok.payload_id, ok.fetched_at, d.key AS day, d.value AS legs FROM ok, json_each(ok.body, '$.rates') d
), entries AS (
  SELECT payload_id, fetched_at, CAST(day AS DATE) AS rate_date, upper(trim(e.key)) AS quote_currency,
         CASE WHEN e.type IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(e.value AS DOUBLE) END AS exchange_rate
  FROM days, json_each(days.legs) e
), usable AS (
  SELECT * FROM entries
  WHERE quote_currency <> 'EUR' AND quote_currency IN (SELECT upper(trim(currency_code)) FROM currency_codes)
    AND exchange_rate IS NOT NULL AND exchange_rate > 0 AND exchange_rate < 1e10
)
SELECT rate_date, 'EUR' AS base_currency, quote_currency,
       arg_max(exchange_rate, (fetched_at, payload_id, exchange_rate)) AS exchange_rate
FROM usable GROUP BY rate_date, quote_currency
  ) e
), units AS (
  SELECT rate_date, currency, CAST(replace(CAST(CAST(CAST(rate AS VARCHAR) AS DECIMAL(38,18)) AS VARCHAR), '.', '') AS HUGEINT) AS u
  FROM clean
  UNION ALL
  SELECT DISTINCT rate_date, 'EUR', CAST(1000000000000000000 AS HUGEINT) FROM clean
)
SELECT a.rate_date, a.currency AS base_currency, c.currency AS quote_currency,
       CAST(CAST((2 * c.u * 100000000 + a.u) // (2 * a.u) AS DECIMAL(38,0)) * CAST(0.00000001 AS DECIMAL(38,8)) AS DECIMAL(18,8)) AS exchange_rate
FROM units a JOIN units c ON a.rate_date = c.rate_date AND a.currency <> c.currency
), y AS (
WITH base AS (
  SELECT rate_date, base_currency, quote_currency, exchange_rate,
         CAST(CAST(exchange_rate AS DECIMAL(38,8)) * 100000000 AS HUGEINT) AS t
  FROM pairs
), run AS (
  SELECT rate_date, base_currency, quote_currency, t,
         CAST(COUNT(*) OVER w AS HUGEINT) AS n,
         SUM(t) OVER w AS s1, SUM(t * t) OVER w AS s2,
         FIRST_VALUE(t) OVER w AS f,
         MIN(exchange_rate) OVER w AS lo, MAX(exchange_rate) OVER w AS hi
  FROM base
  WINDOW w AS (PARTITION BY base_currency, quote_currency, year(rate_date) ORDER BY rate_date
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), mm AS (
  SELECT *, n * s2 - s1 * s1 AS m FROM run
), rr AS (
  SELECT *, CAST(floor(sqrt(CAST(m AS DOUBLE)) / CAST(n AS DOUBLE) + 0.5) AS HUGEINT) AS r0 FROM mm
), r AS (
  SELECT *, CASE WHEN r0 > 0 AND 4 * m < (2 * r0 - 1) * (2 * r0 - 1) * n * n THEN r0 - 1
                 WHEN 4 * m >= (2 * r0 + 1) * (2 * r0 + 1) * n * n THEN r0 + 1
                 ELSE r0 END AS sd
  FROM rr
)
SELECT rate_date, base_currency, quote_currency,
  CAST(CAST((2 * s1 + n) // (2 * n) AS DECIMAL(38,0)) * CAST(0.00000001 AS DECIMAL(38,8)) AS DECIMAL(18,8)) AS ytd_avg_rate,
  lo AS ytd_min_rate,
  hi AS ytd_max_rate,
  CAST(CAST(f AS DECIMAL(38,0)) * CAST(0.00000001 AS DECIMAL(38,8)) AS DECIMAL(18,8)) AS ytd_first_rate,
  CAST(CAST(t AS DECIMAL(38,0)) * CAST(0.00000001 AS DECIMAL(38,8)) AS DECIMAL(18,8)) AS ytd_last_rate,
  CAST(n AS INTEGER) AS ytd_days_count,
  CASE WHEN m <> 0 THEN CAST(CAST((2 * m + n * n * 100000000) // (2 * n * n * 100000000) AS DECIMAL(38,0))
                             * CAST(0.00000001 AS DECIMAL(38,8)) AS DECIMAL(18,8)) END AS ytd_variance,
  CASE WHEN m <> 0 THEN CAST(CAST(sd AS DECIMAL(38,0)) * CAST(0.00000001 AS DECIMAL(38,8)) AS DECIMAL(18,8)) END AS ytd_std_dev,
  CAST(CAST(sign(t - f) * ((2 * abs(t - f) * 1000000 + f) // (2 * f)) AS DECIMAL(38,0))
       * CAST(0.0001 AS DECIMAL(38,4)) AS DECIMAL(10,4)) AS ytd_change_pct
FROM r
)
SELECT rate_date, base_currency, quote_currency, ytd_last_rate AS exchange_rate, ytd_avg_rate, ytd_min_rate, ytd_max_rate,
       ytd_first_rate, ytd_last_rate, ytd_days_count, ytd_variance, ytd_std_dev, ytd_change_pct FROM y
