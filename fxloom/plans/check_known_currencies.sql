-- Raw legs with a code outside the currency dimension.
WITH k AS (SELECT upper(trim(currency_code)) AS c FROM currency_codes)
SELECT * FROM rate_legs
WHERE upper(trim(base_currency)) NOT IN (SELECT c FROM k) OR upper(trim(quote_currency)) NOT IN (SELECT c FROM k)
