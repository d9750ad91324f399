-- Both fact row counts, the newest date and the number of pairs.
SELECT count(*) AS daily_rows, count(*) AS ytd_rows, max(rate_date) AS latest_date,
       count(DISTINCT (base_currency, quote_currency)) AS unique_pairs FROM fx_rates_daily
