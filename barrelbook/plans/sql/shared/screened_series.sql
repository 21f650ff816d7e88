-- Series values from lines, responses and files, with the reason if one is invalid.
-- uses: response_records, file_records
WITH written AS (
    SELECT 'line' AS origin, line_id AS id, 0 AS record_no, feed, series_key, period AS period_text, value AS value_text
    FROM series_lines
    UNION ALL
    SELECT 'response', response_id, record_no, feed, series_key, period, value FROM response_records
    UNION ALL
    SELECT layer, file_id, record_no, feed, series_key, cells[list_position(names, 'period')],
           cells[list_position(names, CASE WHEN layer = 'raw' THEN 'value'
                                           WHEN feed = 'price' THEN 'price_usd' ELSE 'production_kbd' END)]
    FROM file_records
    WHERE layer IN ('raw', 'processed')
)
SELECT origin, id, record_no, feed, series_key,
       CASE WHEN origin <> 'processed' AND period_text SIMILAR TO '\d{4}-\d\d?'
            THEN TRY_CAST(period_text || '-1' AS DATE)
            WHEN origin = 'processed' AND period_text SIMILAR TO '\d{4}-\d\d-\d\d'
            THEN date_trunc('month', TRY_CAST(period_text AS DATE))::DATE END AS period,
       regexp_extract(value_text, '^[\t-\r\x85\pZ]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\t-\r\x85\pZ]*$', 1)
           AS numeral,
       TRY_CAST(numeral AS DOUBLE) AS value,
       TRY_CAST(numeral AS DECIMAL(38, 24)) AS exact_value,
       TRY_CAST(round(exact_value, 2) AS DECIMAL(10, 2)) AS rounded_value,
       CASE WHEN period IS NULL THEN 'bad_date'
            WHEN isfinite(value) IS NOT TRUE THEN 'non_numeric'
            WHEN value < CASE feed WHEN 'price' THEN 5 ELSE 100 END THEN 'below_minimum'
            WHEN value > CASE feed WHEN 'price' THEN 250 ELSE 3000 END THEN 'above_maximum' END AS reject_reason
FROM written
WHERE feed IN ('price', 'production')
