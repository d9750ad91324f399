-- EUR revenue and sale counts per product; EUR sales at rate 1.
WITH s AS (
  SELECT DISTINCT sale_id, sale_date, product_id, amount_local_currency, upper(trim(local_currency)) AS cur FROM sale_records
), j AS (
  SELECT s.*, CASE WHEN s.cur = 'EUR' THEN CAST(1 AS DECIMAL(18,8)) ELSE r.exchange_rate END AS fx
  FROM s LEFT JOIN fx_rates_daily r ON r.base_currency = 'EUR' AND r.quote_currency = s.cur AND r.rate_date = s.sale_date
), t AS (
  SELECT *, CAST(CAST(amount_local_currency AS DECIMAL(38,2)) * 100 AS HUGEINT) AS a, CAST(CAST(fx AS DECIMAL(38,8)) * 100000000 AS HUGEINT) AS r FROM j
), c AS (
  SELECT product_id, CAST(CAST(sign(a) * ((2 * abs(a) * 100000000 + r) // (2 * r)) AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(38,2)) AS DECIMAL(38,2)) AS amount_eur FROM t
)
SELECT product_id, count(*) AS sales_count, count(amount_eur) AS converted_count, CAST(sum(amount_eur) AS DECIMAL(38,2)) AS revenue_eur
FROM c GROUP BY product_id
