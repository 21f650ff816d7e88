-- uses: field_barrels
WITH high AS (
    SELECT *, production_month - to_months((row_number() OVER history)::INTEGER) AS spell
    FROM field_barrels
    WHERE capacity > 0 AND (capacity - produced) * 4 > capacity
    WINDOW history AS (PARTITION BY territory, field_name ORDER BY production_month)
)
SELECT territory, field_name, min(production_month) AS start_month, max(production_month) AS end_month,
       count(*)::INTEGER AS months, max(nameplate_kbd - production_kbd)::DECIMAL(12, 3) AS peak_shut_in_kbd,
       (sum(offline * days)::BIGINT * 0.001)::DECIMAL(24, 3) AS lost_kbbl,
       first(shut_in_reason ORDER BY production_month) FILTER (shut_in_reason IS NOT NULL) AS first_reason
FROM high
GROUP BY territory, field_name, spell
