-- The six run-log events of one successful run and the rows each step reports.
WITH legs AS (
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
), pairs AS (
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
), starts AS (
  SELECT year(rate_date) AS y, min(rate_date) AS e FROM pairs GROUP BY 1
), merged AS (
  SELECT rate_date, base_currency, quote_currency FROM fx_rates_daily
  UNION SELECT rate_date, base_currency, quote_currency FROM pairs
), recomputed AS (
  SELECT count(*) AS n FROM merged JOIN starts ON year(merged.rate_date) = starts.y WHERE merged.rate_date >= starts.e
)
SELECT 1 AS event_order, 'extract' AS pipeline_step, 'running' AS status, 0 AS rows_processed
UNION ALL SELECT 2, 'extract', 'success', CAST((SELECT count(*) FROM legs) AS INTEGER)
UNION ALL SELECT 3, 'transform', 'running', 0
UNION ALL SELECT 4, 'transform', 'success', CAST(2 * (SELECT count(*) FROM pairs) AS INTEGER)
UNION ALL SELECT 5, 'load', 'running', 0
UNION ALL SELECT 6, 'load', 'success', CAST((SELECT count(*) FROM pairs) + (SELECT n FROM recomputed) AS INTEGER)
