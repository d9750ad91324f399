-- The raw EUR legs of the whole archive: usable entries of accepted responses, latest fetch winning.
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
