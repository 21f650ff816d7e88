-- uses: winning_series_lines
SELECT feed, series_key, count(*) AS row_count, min(period) AS first_period, max(period) AS last_period,
       min(rounded_value) AS min_value, max(rounded_value) AS max_value,
       round(floor(sum(exact_value) * 1000)::BIGINT // count(*) * 0.001, 2)::DECIMAL(10, 2) AS mean_value
FROM winning_series_lines
GROUP BY ALL
