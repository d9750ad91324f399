-- Sales since 2024-01-01 converted to EUR at the exact date's rate; EUR sales have none.
WITH s AS (
  SELECT DISTINCT sale_id, sale_date, product_id, amount_local_currency, local_currency, upper(trim(local_currency)) AS cur
  FROM sale_records WHERE sale_date >= DATE '2024-01-01'
), j AS (
  SELECT s.*, r.exchange_rate AS fx_to_eur FROM s LEFT JOIN fx_rates_daily r
    ON r.base_currency = 'EUR' AND r.quote_currency = s.cur AND r.rate_date = s.sale_date
), t AS (
  SELECT *, CAST(CAST(amount_local_currency AS DECIMAL(38,2)) * 100 AS HUGEINT) AS a, CAST(CAST(fx_to_eur AS DECIMAL(38,8)) * 100000000 AS HUGEINT) AS r FROM j
)
SELECT sale_id, sale_date, product_id, amount_local_currency, local_currency, fx_to_eur,
       CAST(CAST(sign(a) * ((2 * abs(a) * 100000000 + r) // (2 * r)) AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(38,2)) AS DECIMAL(38,2)) AS amount_eur
FROM t
