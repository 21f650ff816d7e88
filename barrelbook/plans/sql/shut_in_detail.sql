-- uses: field_barrels
SELECT territory, production_month, field_name, operator, crude_grade, production_kbd, nameplate_kbd,
       (nameplate_kbd - production_kbd)::DECIMAL(10, 3) AS shut_in_kbd, shut_in_reason,
       round((offline * 10000 // nullif(capacity, 0))::BIGINT * 0.01, 1)::DECIMAL(20, 1) AS shut_in_pct,
       row_number() OVER (PARTITION BY territory ORDER BY production_month DESC, offline DESC, field_name) AS position
FROM field_barrels
WHERE nameplate_kbd > production_kbd
