-- uses: screened_series
SELECT feed, series_key, period, first(rounded_value ORDER BY id DESC, record_no) AS value,
       max(id) AS response_id, count(DISTINCT id) AS fetch_count
FROM screened_series
WHERE origin = 'response' AND reject_reason IS NULL
GROUP BY ALL
