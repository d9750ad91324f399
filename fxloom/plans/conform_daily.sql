-- Cross rates from the clean legs as daily-fact rows loaded at 2027-01-01 00:00 UTC.
WITH pairs AS (
WITH legs AS (
  SELECT rate_date, upper(trim(base_currency)) AS b, upper(trim(quote_currency)) AS q, exchange_rate, seq
  FROM rate_legs
), clean AS (
  SELECT rate_date, q AS currency, arg_max(exchange_rate, seq) AS rate
  FROM legs
  WHERE b = 'EUR' AND q <> 'EUR' AND q IN (SELECT upper(trim(currency_code)) FROM currency_codes)
    AND exchange_rate IS NOT NULL AND NOT isnan(exchange_rate) AND exchange_rate > 0 AND exchange_rate < 1e10
  GROUP BY rate_date, q
), units AS (
  SELECT rate_date, currency, CAST(replace(CAST(CAST(CAST(rate AS VARCHAR) AS DECIMAL(38,18)) AS VARCHAR), '.', '') AS HUGEINT) AS u
  FROM clean
  UNION ALL
  SELECT DISTINCT rate_date, 'EUR', CAST(1000000000000000000 AS HUGEINT) FROM clean
)
SELECT a.rate_date, a.currency AS base_currency, c.currency AS quote_currency,
       CAST(CAST((2 * c.u * 100000000 + a.u) // (2 * a.u) AS DECIMAL(38,0)) * CAST(0.00000001 AS DECIMAL(38,8)) AS DECIMAL(18,8)) AS exchange_rate
FROM units a JOIN units c ON a.rate_date = c.rate_date AND a.currency <> c.currency
)
SELECT rate_date, base_currency, quote_currency, exchange_rate, 'Frankfurter' AS source,
       TIMESTAMPTZ '2027-01-01 00:00:00+00' AS created_at, TIMESTAMPTZ '2027-01-01 00:00:00+00' AS updated_at,
       CAST(year(rate_date) AS INTEGER) AS rate_year
FROM pairs
