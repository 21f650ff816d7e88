WITH over_quota AS (
    SELECT *, year(quota_month) * 12 + month(quota_month)
              - row_number() OVER (PARTITION BY territory ORDER BY quota_month) AS spell
    FROM production_quotas
    WHERE quota_kbd > 0 AND actual_kbd > quota_kbd
), spells AS (
    SELECT territory, min(quota_month) AS start_month, max(quota_month) AS end_month, count(*)::INTEGER AS months,
           sum((actual_kbd - quota_kbd) * day(last_day(quota_month)))::DECIMAL(24, 2) AS excess_kbbl,
           round(max(((actual_kbd - quota_kbd) * 100)::BIGINT * 100000 // (quota_kbd * 100)::BIGINT) * 0.001, 2)
               ::DECIMAL(20, 2) AS peak_compliance_pct
    FROM over_quota
    GROUP BY territory, spell
)
SELECT *, NOT EXISTS (FROM production_quotas q WHERE q.territory = s.territory AND quota_month > end_month) AS ongoing
FROM spells s
