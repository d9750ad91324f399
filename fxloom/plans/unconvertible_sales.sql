-- Sales that cannot be converted to EUR, by the first reason that applies.
WITH s AS (
  SELECT DISTINCT sale_id, sale_date, amount_local_currency, upper(trim(local_currency)) AS cur FROM sale_records
), r AS (
  SELECT s.*, CASE
      WHEN cur IS NULL THEN 'null_currency'
      WHEN cur NOT IN (SELECT upper(trim(currency_code)) FROM currency_codes) THEN 'unknown_currency'
      WHEN amount_local_currency IS NULL THEN 'null_amount'
      WHEN cur <> 'EUR' AND NOT EXISTS (SELECT 1 FROM fx_rates_daily f WHERE f.base_currency = 'EUR'
                                         AND f.quote_currency = s.cur AND f.rate_date = s.sale_date) THEN 'no_rate'
    END AS reason
  FROM s
)
SELECT reason, count(*) AS sales_count, min(sale_date) AS first_date, max(sale_date) AS last_date
FROM r WHERE reason IS NOT NULL GROUP BY reason
