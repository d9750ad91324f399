-- Raw legs quoting a currency against itself once codes are normalised.
SELECT * FROM rate_legs WHERE upper(trim(base_currency)) = upper(trim(quote_currency))
