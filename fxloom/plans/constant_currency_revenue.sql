-- EUR revenue per year and currency at each day's rate and at the previous year's average.
WITH s AS (
  SELECT DISTINCT sale_id, sale_date, amount_local_currency, upper(trim(local_currency)) AS cur FROM sale_records
), j AS (
  SELECT year(s.sale_date) AS y, s.cur, CAST(CAST(amount_local_currency AS DECIMAL(38,2)) * 100 AS HUGEINT) AS a,
         CASE WHEN s.cur = 'EUR' THEN 100000000 ELSE CAST(CAST(r.exchange_rate AS DECIMAL(38,8)) * 100000000 AS HUGEINT) END AS r
  FROM s LEFT JOIN fx_rates_daily r ON r.base_currency = 'EUR' AND r.quote_currency = s.cur AND r.rate_date = s.sale_date
), c AS (
  SELECT y, cur, count(*) AS n, sum(a)::HUGEINT AS local, sum(sign(a) * ((2 * abs(a) * 100000000 + r) // (2 * r)))::HUGEINT AS eur
  FROM j WHERE a IS NOT NULL AND r IS NOT NULL GROUP BY ALL
), p AS (
  SELECT year(rate_date) + 1 AS y, quote_currency AS cur, (2 * sum(t) + count(*))::HUGEINT // (2 * count(*)) AS avg
  FROM (SELECT *, CAST(CAST(exchange_rate AS DECIMAL(38,8)) * 100000000 AS HUGEINT) AS t FROM fx_rates_daily WHERE base_currency = 'EUR')
  GROUP BY ALL
), k AS (
  SELECT c.*, CASE WHEN cur = 'EUR' THEN 100000000 ELSE avg END AS prior FROM c LEFT JOIN p USING (y, cur)
), m AS (
  SELECT *, (sign(local) * ((2 * abs(local) * 100000000 + prior) // (2 * prior)))::HUGEINT AS constant FROM k WHERE prior IS NOT NULL
)
SELECT y AS sale_year, cur AS local_currency, n AS sales_count, eur::DECIMAL(36,0) * 0.01 AS revenue_eur,
       prior::DECIMAL(28,0) * 0.00000001 AS prior_avg_rate, constant::DECIMAL(36,0) * 0.01 AS constant_revenue_eur,
       (eur - constant)::DECIMAL(36,0) * 0.01 AS fx_effect_eur
FROM m
