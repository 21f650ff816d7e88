-- uses: response_records
SELECT response_id, record_no, series_key AS territory, period, value::DOUBLE AS value
FROM response_records
WHERE feed = 'production'
