WITH short AS (
    SELECT territory, quota_month AS production_month, year(quota_month)::INTEGER AS year,
           day(last_day(quota_month)) AS days, (quota_kbd - actual_kbd) * days AS shortfall
    FROM production_quotas
    WHERE actual_kbd < quota_kbd
), losses AS (
    SELECT territory, year, production_month, shortfall, field_name,
           greatest(nameplate_kbd - production_kbd, 0) * days AS lost
    FROM short LEFT JOIN production_by_field USING (territory, production_month)
), years AS (
    SELECT territory, year, count(*) AS short_months, count(*) FILTER (lost >= shortfall) AS covered_months,
           sum(shortfall)::DECIMAL(24, 3) AS shortfall_kbbl,
           sum(least(shortfall, lost))::DECIMAL(24, 3) AS recoverable_kbbl
    FROM (SELECT territory, year, production_month, shortfall, sum(lost) AS lost FROM losses GROUP BY ALL)
    GROUP BY ALL
), top_fields AS (
    SELECT territory, year, first(field_name ORDER BY lost DESC, field_name) AS top_field
    FROM (SELECT territory, year, field_name, sum(lost) AS lost FROM losses GROUP BY ALL)
    WHERE lost > 0
    GROUP BY ALL
)
SELECT * FROM years LEFT JOIN top_fields USING (territory, year)
