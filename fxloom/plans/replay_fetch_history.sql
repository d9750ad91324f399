-- Each leg's final value and history after applying every fetch in order as an upsert.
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
), legs AS (
  SELECT payload_id, any_value(fetched_at) AS fetched_at, rate_date, quote_currency, max(exchange_rate) AS exchange_rate
  FROM entries
  WHERE quote_currency <> 'EUR' AND quote_currency IN (SELECT upper(trim(currency_code)) FROM currency_codes)
    AND exchange_rate IS NOT NULL AND exchange_rate > 0 AND exchange_rate < 1e10
  GROUP BY payload_id, rate_date, quote_currency
), steps AS (
  SELECT *, LAG(exchange_rate) OVER (PARTITION BY rate_date, quote_currency ORDER BY fetched_at, payload_id) AS prev FROM legs
), ch AS (
  SELECT *, prev IS NOT NULL AND prev <> exchange_rate AS changed FROM steps
)
SELECT rate_date, quote_currency, arg_max(exchange_rate, (fetched_at, payload_id)) AS exchange_rate,
       min(fetched_at) AS first_loaded_at,
       coalesce(max(fetched_at) FILTER (WHERE changed), min(fetched_at)) AS last_changed_at,
       CAST(1 + count(*) FILTER (WHERE changed) AS INTEGER) AS versions
FROM ch GROUP BY rate_date, quote_currency
