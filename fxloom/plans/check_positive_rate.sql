-- Raw legs whose rate is NaN or not positive.
SELECT * FROM rate_legs WHERE isnan(exchange_rate) OR exchange_rate <= 0
