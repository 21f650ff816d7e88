SELECT territory, month, field_total_kbd, national_kbd, self_reported_kbd,
       round(((field_total_kbd - national_kbd) * 1000)::BIGINT * 100000
             // nullif(national_kbd * 1000, 0)::BIGINT * 0.001, 2)::DECIMAL(24, 2) AS field_gap_pct,
       round(((self_reported_kbd - national_kbd) * 100)::BIGINT * 100000
             // nullif(national_kbd * 100, 0)::BIGINT * 0.001, 2)::DECIMAL(24, 2) AS self_reported_gap_pct
FROM (SELECT territory, production_month AS month, sum(production_kbd)::DECIMAL(20, 3) AS field_total_kbd
      FROM production_by_field
      GROUP BY ALL)
FULL JOIN (SELECT territory, production_month AS month, production_kbd AS national_kbd FROM national_production)
    USING (territory, month)
FULL JOIN (SELECT territory, quota_month AS month, actual_kbd AS self_reported_kbd FROM production_quotas)
    USING (territory, month)
