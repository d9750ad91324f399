-- EUR/NOK on 2026-09-30 exactly.
SELECT rate_date, base_currency, quote_currency, exchange_rate, source, base_currency || '/' || quote_currency AS currency_pair
FROM fx_rates_daily WHERE base_currency = 'EUR' AND quote_currency = 'NOK' AND rate_date = DATE '2026-09-30'
