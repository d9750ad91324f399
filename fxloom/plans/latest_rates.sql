-- Each pair's newest stored row with its label.
SELECT rate_date, base_currency, quote_currency, exchange_rate, source, base_currency || '/' || quote_currency AS currency_pair
FROM fx_rates_daily
QUALIFY row_number() OVER (PARTITION BY base_currency, quote_currency ORDER BY rate_date DESC) = 1
