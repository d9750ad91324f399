-- Violation counts of the six raw-leg checks.
WITH k AS (SELECT upper(trim(currency_code)) AS c FROM currency_codes)
SELECT 'check_not_null' AS check_name, count(*) AS violations FROM rate_legs
  WHERE rate_date IS NULL OR base_currency IS NULL OR quote_currency IS NULL OR exchange_rate IS NULL
UNION ALL SELECT 'check_positive_rate', count(*) FROM rate_legs WHERE isnan(exchange_rate) OR exchange_rate <= 0
UNION ALL SELECT 'check_distinct_currencies', count(*) FROM rate_legs WHERE upper(trim(base_currency)) = upper(trim(quote_currency))
UNION ALL SELECT 'check_unique_key', count(*) FROM (
  SELECT rate_date, upper(trim(base_currency)), upper(trim(quote_currency)) FROM rate_legs GROUP BY ALL HAVING count(*) > 1)
UNION ALL SELECT 'check_known_currencies', count(*) FROM rate_legs
  WHERE upper(trim(base_currency)) NOT IN (SELECT c FROM k) OR upper(trim(quote_currency)) NOT IN (SELECT c FROM k)
UNION ALL SELECT 'check_column_ranges', count(*) FROM rate_legs
  WHERE length(trim(base_currency)) <> 3 OR length(trim(quote_currency)) <> 3
     OR (exchange_rate IS NOT NULL AND NOT isnan(exchange_rate) AND abs(exchange_rate) >= 9999999999.999999995)
