-- uses: screened_series
SELECT feed, series_key, period, min(id) AS line_id, first(s.value ORDER BY id) AS value,
       count(DISTINCT id) AS line_count, min(s.value) AS min_value, max(s.value) AS max_value
FROM screened_series s
WHERE origin = 'line' AND reject_reason IS NULL
GROUP BY ALL
