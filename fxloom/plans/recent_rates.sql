-- The ten newest EUR/NOK rows, all columns.
SELECT * FROM fx_rates_daily WHERE base_currency = 'EUR' AND quote_currency = 'NOK' ORDER BY rate_date DESC LIMIT 10
