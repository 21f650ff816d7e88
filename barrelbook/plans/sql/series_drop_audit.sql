-- uses: screened_series
SELECT feed, series_key, count(*) AS rows_loaded,
       count(*) FILTER (fate = 'bad_date') AS bad_date,
       count(*) FILTER (fate = 'non_numeric') AS non_numeric,
       count(*) FILTER (fate = 'below_minimum') AS below_minimum,
       count(*) FILTER (fate = 'above_maximum') AS above_maximum,
       count(*) FILTER (fate = 'duplicate') AS duplicate,
       count(*) FILTER (fate IS NULL) AS rows_kept
FROM (SELECT feed, series_key,
             coalesce(reject_reason, CASE WHEN row_number() OVER same_month > 1 THEN 'duplicate' END) AS fate
      FROM screened_series
      WHERE origin = 'line'
      WINDOW same_month AS (PARTITION BY feed, series_key, period, reject_reason))
GROUP BY ALL
