-- The newest rate of every EUR pair.
SELECT rate_date, base_currency || '/' || quote_currency AS currency_pair, exchange_rate, source
FROM fx_rates_daily WHERE base_currency = 'EUR'
QUALIFY row_number() OVER (PARTITION BY quote_currency ORDER BY rate_date DESC) = 1
