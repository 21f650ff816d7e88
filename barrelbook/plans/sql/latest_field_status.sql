-- uses: field_barrels
SELECT territory, field_name, production_month, operator, production_kbd, nameplate_kbd, shut_in_reason,
       round((offline * 10000 // nullif(capacity, 0))::BIGINT * 0.01, 1)::DECIMAL(20, 1) AS shut_in_pct,
       CASE WHEN shut_in_pct > 25 THEN 'high' WHEN shut_in_pct > 10 THEN 'medium' ELSE 'low' END AS severity,
       date_diff('month', production_month, newest_month)::INTEGER AS months_behind
FROM (SELECT *, max(production_month) OVER (PARTITION BY territory) AS newest_month FROM field_barrels)
WHERE production_kbd IS NOT NULL
QUALIFY production_month = max(production_month) OVER (PARTITION BY territory, field_name)
