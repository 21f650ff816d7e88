-- Quota reports with a readable month, and their figures as the quota table would hold them.
-- uses: read_reports
SELECT origin, id, record_no, territory, report_month AS quota_month,
       numerals[1]::DOUBLE AS quota_kbd, numerals[2]::DOUBLE AS actual_kbd,
       TRY_CAST(round(TRY_CAST(numerals[1] AS DECIMAL(38, 24)), 2) AS DECIMAL(10, 2)) AS rounded_quota,
       TRY_CAST(round(TRY_CAST(numerals[2] AS DECIMAL(38, 24)), 2) AS DECIMAL(10, 2)) AS rounded_actual
FROM read_reports
WHERE origin IN ('quota line', 'quota file') AND report_month IS NOT NULL
