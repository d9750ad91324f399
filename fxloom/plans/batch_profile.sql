-- Rows, date range, distinct dates and normalised pairs of the raw legs.
SELECT count(*) AS row_count, min(rate_date) AS first_date, max(rate_date) AS last_date, count(DISTINCT rate_date) AS unique_dates,
       count(DISTINCT (upper(trim(base_currency)), upper(trim(quote_currency)))) AS unique_pairs FROM rate_legs
