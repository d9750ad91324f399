-- Every raw leg with normalised codes and its validity.
SELECT rate_date, upper(trim(base_currency)) AS base_currency, upper(trim(quote_currency)) AS quote_currency, exchange_rate, seq,
       coalesce(upper(trim(base_currency)) = 'EUR' AND upper(trim(quote_currency)) <> 'EUR'
                AND upper(trim(quote_currency)) IN (SELECT upper(trim(currency_code)) FROM currency_codes)
                AND exchange_rate IS NOT NULL AND NOT isnan(exchange_rate) AND exchange_rate > 0 AND exchange_rate < 1e10, false) AS valid
FROM rate_legs
