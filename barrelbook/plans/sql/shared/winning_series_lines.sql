-- uses: screened_series
SELECT * FROM screened_series WHERE origin = 'line' AND reject_reason IS NULL
QUALIFY row_number() OVER (PARTITION BY feed, series_key, period ORDER BY id) = 1
