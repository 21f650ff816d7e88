-- uses: field_barrels
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY territory, field_name ORDER BY production_month) AS row_no
    FROM field_barrels
)
SELECT f.territory, f.field_name, f.production_month, f.production_kbd,
       r.production_month AS compared_month, r.production_kbd AS production_kbd_prev_year,
       round(((f.produced - r.produced) * 100000 // nullif(r.produced, 0))::BIGINT * 0.001, 2)::DECIMAL(20, 2)
           AS yoy_change_pct,
       round(((f.produced - c.produced) * 100000 // nullif(c.produced, 0))::BIGINT * 0.001, 2)::DECIMAL(20, 2)
           AS calendar_yoy_pct
FROM numbered f
LEFT JOIN numbered r ON r.territory = f.territory AND r.field_name = f.field_name AND r.row_no = f.row_no - 12
LEFT JOIN numbered c ON c.territory = f.territory AND c.field_name = f.field_name
                    AND c.production_month = f.production_month - INTERVAL 12 MONTH
