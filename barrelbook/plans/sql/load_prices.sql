-- uses: winning_series_lines
SELECT coalesce(series_id, series_key) AS series_id, coalesce(price_date, period) AS price_date,
       coalesce(rounded_value, price_usd) AS price_usd,
       CASE WHEN period IS NULL THEN source ELSE 'EIA' END AS source,
       CASE WHEN s.price_date IS NULL THEN TIMESTAMP '2027-01-01' ELSE created_at END AS created_at
FROM spot_prices s
FULL JOIN (FROM winning_series_lines WHERE feed = 'price') ON series_key = series_id AND period = price_date
