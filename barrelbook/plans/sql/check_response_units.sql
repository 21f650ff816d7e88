-- uses: response_records, screened_series
WITH valid AS (
    SELECT s.series_key AS territory, unit,
           row_number() OVER (PARTITION BY s.series_key, s.period ORDER BY id DESC, s.record_no) = 1 AS is_loaded
    FROM screened_series s JOIN response_records r ON response_id = id AND r.record_no = s.record_no
    WHERE origin = 'response' AND s.feed = 'production' AND reject_reason IS NULL
)
SELECT territory, unit, count(*) AS valid_records, count(*) FILTER (is_loaded) AS loaded_months
FROM valid
GROUP BY territory, unit
QUALIFY count(*) OVER (PARTITION BY territory) > 1
