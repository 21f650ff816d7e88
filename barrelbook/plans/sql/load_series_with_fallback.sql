-- uses: screened_series
WITH chosen AS (
    SELECT coalesce(max(file_id) FILTER (layer = 'processed'), max(file_id) FILTER (layer = 'raw')) AS id
    FROM report_files
    GROUP BY feed, series_key
)
SELECT feed, series_key, period, arg_min(rounded_value, record_no) AS value, id AS file_id, origin AS layer
FROM screened_series JOIN chosen USING (id)
WHERE origin IN ('raw', 'processed') AND reject_reason IS NULL
GROUP BY ALL
