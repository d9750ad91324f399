-- EUR against NOK, SEK and PLN over the first quarter of 2026.
SELECT rate_date, base_currency, quote_currency, exchange_rate FROM fx_rates_daily
WHERE rate_date BETWEEN DATE '2026-01-01' AND DATE '2026-03-31' AND base_currency = 'EUR' AND quote_currency IN ('NOK', 'SEK', 'PLN')
