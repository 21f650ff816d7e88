-- uses: read_reports
SELECT split_part(origin, ' ', 1) AS feed, territory, form, count(*) AS line_count,
       min(report_month) AS first_month, max(report_month) AS last_month
FROM read_reports
WHERE origin IN ('field line', 'quota line')
GROUP BY ALL
