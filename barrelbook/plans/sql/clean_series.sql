-- uses: winning_series_lines
SELECT feed, series_key, period, value, id AS line_id FROM winning_series_lines
