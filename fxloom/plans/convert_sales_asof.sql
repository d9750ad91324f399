-- Every sale at the latest EUR rate of the seven days up to its date.
WITH s AS (
  SELECT DISTINCT ON (sale_id) *, upper(trim(local_currency)) AS cur FROM sale_records
), r AS (
  SELECT quote_currency AS cur, rate_date, exchange_rate FROM fx_rates_daily WHERE base_currency = 'EUR'
), j AS (
  SELECT s.*, CASE WHEN s.cur = 'EUR' THEN s.sale_date WHEN r.rate_date >= s.sale_date - 7 THEN r.rate_date END AS known_on,
         CASE WHEN s.cur = 'EUR' THEN CAST(1 AS DECIMAL(18,8)) WHEN r.rate_date >= s.sale_date - 7 THEN r.exchange_rate END AS fx
  FROM s ASOF LEFT JOIN r ON s.cur = r.cur AND s.sale_date >= r.rate_date
), t AS (
  SELECT *, CAST(amount_local_currency * 100 AS HUGEINT) * 100000000 AS n, CAST(CAST(fx AS DECIMAL(38,8)) * 100000000 AS HUGEINT) AS d FROM j
)
SELECT sale_id, sale_date, product_id, amount_local_currency, local_currency, known_on AS rate_date, fx AS fx_to_eur,
       CAST(CAST(sign(n) * ((2 * abs(n) + d) // (2 * d)) AS DECIMAL(36,0)) * CAST(0.01 AS DECIMAL(2,2)) AS DECIMAL(38,2)) AS amount_eur
FROM t
