-- uses: complete_field_panel
WITH runs AS (
    SELECT territory, field_name, min(production_month) AS gap_start, max(production_month) AS gap_end,
           count(*)::INTEGER AS months, (count(*) FILTER (status = 'no_figure'))::INTEGER AS null_months
    FROM complete_field_panel
    WHERE status <> 'reported'
    GROUP BY territory, field_name, last_reported_month
)
SELECT r.*, b.production_kbd AS kbd_before, a.production_kbd AS kbd_after
FROM runs r
LEFT JOIN production_by_field b
    ON b.territory = r.territory AND b.field_name = r.field_name AND b.production_month = gap_start - INTERVAL 1 MONTH
LEFT JOIN production_by_field a
    ON a.territory = r.territory AND a.field_name = r.field_name AND a.production_month = gap_end + INTERVAL 1 MONTH
