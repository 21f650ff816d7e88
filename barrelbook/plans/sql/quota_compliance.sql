SELECT q.territory, quota_month, quota_kbd, actual_kbd, production_kbd AS eia_production_kbd,
       (actual_kbd - quota_kbd)::DECIMAL(12, 2) AS vs_quota_kbd,
       round((vs_quota_kbd * 100)::BIGINT * 100000 // nullif(quota_kbd * 100, 0)::BIGINT * 0.001, 2)::DECIMAL(20, 2)
           AS compliance_pct
FROM production_quotas q LEFT JOIN national_production n ON n.territory = q.territory AND production_month = quota_month
