-- Per month, the kth greatest loss of its foreign revenue over all past daily moves, k a hundredth of them.
WITH s AS (
  SELECT DISTINCT ON (sale_id) *, upper(trim(local_currency)) AS cur FROM sale_records
), t AS (
  SELECT date_trunc('month', s.sale_date)::DATE AS month, s.cur, CAST(amount_local_currency * 100 AS HUGEINT) * 100000000 AS n,
         CAST(CAST(r.exchange_rate AS DECIMAL(38,8)) * 100000000 AS HUGEINT) AS d
  FROM s JOIN fx_rates_daily r ON r.base_currency = 'EUR' AND r.quote_currency = s.cur AND r.rate_date = s.sale_date
  WHERE s.cur <> 'EUR' AND amount_local_currency IS NOT NULL
), e AS (
  SELECT month, cur, CAST(sum(sign(n) * ((2 * abs(n) + d) // (2 * d))) AS DECIMAL(36,0)) * CAST(0.01 AS DECIMAL(2,2)) AS eur FROM t GROUP BY ALL
), p AS (
  SELECT rate_date, quote_currency AS cur, CAST(exchange_rate AS DOUBLE) AS rate,
         CAST(lag(exchange_rate) OVER (PARTITION BY quote_currency ORDER BY rate_date) AS DOUBLE) AS prev
  FROM fx_rates_daily WHERE base_currency = 'EUR'
), q AS (
  SELECT rate_date, cur, CASE WHEN rate > 0 AND prev > 0 THEN prev / rate - 1 ELSE 0 END AS move FROM p WHERE prev IS NOT NULL
), l AS (
  SELECT m.month, x.rate_date, -coalesce(sum(CAST(e.eur AS DOUBLE) * q.move), 0) AS loss
  FROM (SELECT DISTINCT month FROM e) m JOIN (SELECT DISTINCT rate_date FROM q) x ON x.rate_date <= last_day(m.month)
  JOIN e ON e.month = m.month LEFT JOIN q ON q.rate_date = x.rate_date AND q.cur = e.cur
  GROUP BY ALL
), k AS (
  SELECT month, loss, row_number() OVER (PARTITION BY month ORDER BY loss DESC) AS k, count(*) OVER (PARTITION BY month) AS scenarios FROM l
)
SELECT k.month, CAST((SELECT sum(eur) FROM e WHERE e.month = k.month) AS DECIMAL(38,2)) AS exposure_eur, scenarios, loss AS value_at_risk_eur
FROM k WHERE k = ceil(scenarios / 100)
