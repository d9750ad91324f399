-- EUR/NOK against EUR/SEK * SEK/NOK on the ten newest dates holding all three.
WITH d AS (SELECT rate_date, base_currency, quote_currency, exchange_rate,
                  CAST(CAST(exchange_rate AS DECIMAL(38,8)) * 100000000 AS HUGEINT) AS t FROM fx_rates_daily)
SELECT s.rate_date, s.exchange_rate AS stored_rate,
       CAST(CAST((2 * a.t * b.t + 100000000) // 200000000 AS DECIMAL(38,0)) * CAST(0.00000001 AS DECIMAL(38,8)) AS DECIMAL(18,8)) AS calculated_rate,
       CAST(CAST((2 * abs(s.t * 100000000 - a.t * b.t) + s.t) // (2 * s.t) AS DECIMAL(38,0)) * CAST(0.000001 AS DECIMAL(38,6)) AS DECIMAL(38,6)) AS difference_pct
FROM d s
JOIN d a ON a.rate_date = s.rate_date AND a.base_currency = 'EUR' AND a.quote_currency = 'SEK'
JOIN d b ON b.rate_date = s.rate_date AND b.base_currency = 'SEK' AND b.quote_currency = 'NOK'
WHERE s.base_currency = 'EUR' AND s.quote_currency = 'NOK'
ORDER BY s.rate_date DESC LIMIT 10
