-- Raw legs with a null key or rate.
SELECT * FROM rate_legs WHERE rate_date IS NULL OR base_currency IS NULL OR quote_currency IS NULL OR exchange_rate IS NULL
