-- uses: winning_quotas, winning_series_lines
SELECT territory, quota_month, quota_kbd, actual_kbd, rounded_value AS eia_production_kbd,
       (actual_kbd - quota_kbd)::DECIMAL(12, 2) AS vs_quota_kbd,
       round((vs_quota_kbd * 100)::BIGINT * 100000 // nullif(quota_kbd * 100, 0)::BIGINT * 0.001, 2)::DECIMAL(20, 2)
           AS compliance_pct
FROM winning_quotas q
LEFT JOIN winning_series_lines ON feed = 'production' AND series_key = territory AND period = quota_month
WHERE q.origin = 'quota line'
