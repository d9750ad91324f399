-- The daily fact after upserting the cross rates of the clean raw legs at 2027-01-01 00:00 UTC.
WITH batch AS (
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
SELECT coalesce(e.rate_date, b.rate_date) AS rate_date, coalesce(e.base_currency, b.base_currency) AS base_currency,
       coalesce(e.quote_currency, b.quote_currency) AS quote_currency,
       CASE WHEN b.rate_date IS NOT NULL THEN b.exchange_rate ELSE e.exchange_rate END AS exchange_rate,
       CASE WHEN e.rate_date IS NOT NULL THEN e.source ELSE 'Frankfurter' END AS source,
       CASE WHEN e.rate_date IS NOT NULL THEN e.created_at ELSE TIMESTAMPTZ '2027-01-01 00:00:00+00' END AS created_at,
       CASE WHEN b.rate_date IS NOT NULL THEN TIMESTAMPTZ '2027-01-01 00:00:00+00' ELSE e.updated_at END AS updated_at,
       CAST(year(coalesce(e.rate_date, b.rate_date)) AS INTEGER) AS rate_year
FROM fx_rates_daily e FULL OUTER JOIN batch b
  ON e.rate_date = b.rate_date AND e.base_currency = b.base_currency AND e.quote_currency = b.quote_currency
