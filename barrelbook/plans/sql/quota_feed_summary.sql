-- uses: clean_quota_reports
SELECT territory, count(*) AS row_count, min(quota_month) AS first_month, max(quota_month) AS last_month,
       count(actual_kbd / nullif(quota_kbd, 0)) AS compared_rows,
       round(avg((actual_kbd / nullif(quota_kbd, 0) - 1) * 100), 1) AS avg_compliance_pct
FROM clean_quota_reports
GROUP BY ALL
