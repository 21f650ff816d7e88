WITH calendar AS (
    SELECT territory, field_name,
           unnest(generate_series(min(production_month), max(production_month), INTERVAL 1 MONTH))::DATE
               AS production_month
    FROM production_by_field
    GROUP BY territory, field_name
)
SELECT territory, field_name, production_month,
       CASE WHEN f.territory IS NULL THEN 'no_row' WHEN production_kbd IS NULL THEN 'no_figure' ELSE 'reported' END
           AS status,
       production_kbd,
       max(production_month) FILTER (production_kbd IS NOT NULL) OVER history AS last_reported_month,
       (count(production_kbd) OVER (history ROWS 11 PRECEDING))::INTEGER AS reported_of_12
FROM calendar LEFT JOIN production_by_field f USING (territory, field_name, production_month)
WINDOW history AS (PARTITION BY territory, field_name ORDER BY production_month)
