-- uses: response_records
SELECT response_id, record_no, series_key AS series_id, period, value::DOUBLE AS value
FROM response_records
WHERE feed = 'price'
