-- The ten newest dates holding fewer pairs than the fullest date.
WITH d AS (SELECT rate_date, count(DISTINCT (base_currency, quote_currency)) AS pairs_count FROM fx_rates_daily GROUP BY rate_date)
SELECT * FROM d WHERE pairs_count < (SELECT max(pairs_count) FROM d) ORDER BY rate_date DESC LIMIT 10
