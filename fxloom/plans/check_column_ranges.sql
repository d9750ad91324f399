-- Raw legs whose codes are not three characters or whose rate does not fit decimal(18,8).
SELECT * FROM rate_legs
WHERE length(trim(base_currency)) <> 3 OR length(trim(quote_currency)) <> 3
   OR (exchange_rate IS NOT NULL AND NOT isnan(exchange_rate) AND abs(exchange_rate) >= 9999999999.999999995)
