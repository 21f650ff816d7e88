-- uses: field_barrels
WITH peaks AS (
    SELECT territory, field_name, first(production_month ORDER BY produced DESC, production_month) AS peak_month,
           max(production_kbd) AS peak_kbd, max(produced) AS peak
    FROM field_barrels
    WHERE produced > 0
    GROUP BY ALL
), marks AS (
    SELECT territory, field_name, peak_month, peak_kbd,
           first(production_month ORDER BY produced, production_month) AS trough_month,
           min(production_kbd) AS trough_kbd,
           max(production_month) AS latest_month, last(production_kbd ORDER BY production_month) AS latest_kbd,
           peak, min(produced) AS trough, last(produced ORDER BY production_month) AS latest
    FROM field_barrels JOIN peaks USING (territory, field_name)
    WHERE produced IS NOT NULL AND production_month >= peak_month
    GROUP BY ALL
)
SELECT * EXCLUDE (peak, trough, latest),
       round(((peak - latest) * 10000 // peak)::BIGINT * 0.01, 1)::DECIMAL(20, 1) AS decline_pct,
       round(((latest - trough) * 10000 // nullif(peak - trough, 0))::BIGINT * 0.01, 1)::DECIMAL(4, 1) AS recovered_pct
FROM marks
