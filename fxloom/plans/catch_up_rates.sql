-- Requests that may hold weekdays without any stored rate: how often each is made, and the new legs it brings.
WITH answers AS (
  SELECT *, CAST(regexp_extract(request_url, '(\d{4}-\d{2}-\d{2})\.\.', 1) AS DATE) AS start_date,
         CAST(regexp_extract(request_url, '\.\.(\d{4}-\d{2}-\d{2})', 1) AS DATE) AS end_date,
         regexp_extract(request_url, '\?symbols=(.*)$', 1) AS symbols
  FROM (SELECT DISTINCT * FROM rate_payloads)
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY start_date, end_date, symbols ORDER BY fetched_at, payload_id) AS n,
         count(*) OVER (PARTITION BY start_date, end_date, symbols) AS recorded
  FROM answers
), lacking AS (
  SELECT DISTINCT start_date, end_date
  FROM (SELECT start_date, end_date, CAST(unnest(generate_series(start_date, end_date, INTERVAL 1 DAY)) AS DATE) AS day
        FROM (SELECT DISTINCT start_date, end_date FROM answers))
  WHERE isodow(day) < 6 AND day NOT IN (SELECT rate_date FROM fx_rates_daily)
), made AS (
  SELECT start_date, end_date, symbols, coalesce(min(n) FILTER (WHERE http_status = 200 AND n <= 3), 3) AS tries, any_value(recorded) AS recorded
  FROM ranked JOIN lacking USING (start_date, end_date) GROUP BY ALL
), last_answer AS (
  SELECT m.*, r.payload_id, r.http_status, r.body FROM made m JOIN ranked r USING (start_date, end_date, symbols) WHERE r.n = least(m.tries, m.recorded)
), ok AS (
  SELECT * FROM last_answer
  WHERE http_status = 200 AND json_valid(body) AND json_type(body, '$.rates') = 'OBJECT' AND upper(trim(body ->> '$.base')) = 'EUR'
), days AS (
  SELECT ok.payload_id, CAST(d.key AS DATE) AS rate_date, d.value AS legs FROM ok, json_each(ok.body, '$.rates') d
), legs AS (
  SELECT payload_id, count(DISTINCT (rate_date, upper(trim(e.key)))) AS new_legs
  FROM days, json_each(days.legs) e
  WHERE rate_date NOT IN (SELECT rate_date FROM fx_rates_daily) AND upper(trim(e.key)) <> 'EUR'
    AND upper(trim(e.key)) IN (SELECT upper(trim(currency_code)) FROM currency_codes)
    AND CASE WHEN e.type IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(e.value AS DOUBLE) > 0 AND CAST(e.value AS DOUBLE) < 1e10 END
  GROUP BY payload_id
)
SELECT start_date, end_date, symbols, CAST(tries AS INTEGER) AS tries, http_status, coalesce(new_legs, 0) AS new_legs
FROM last_answer LEFT JOIN legs USING (payload_id)
