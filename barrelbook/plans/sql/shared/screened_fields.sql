-- Field reports, cleaned, with the reason if one is dropped, and their figures as the field table would hold them.
-- uses: read_reports
SELECT origin, id, record_no, territory, received_at, report_month AS production_month,
       names[1] AS field_name, names[2] AS operator, names[3] AS crude_grade,
       numerals[1]::DOUBLE AS production_kbd, numerals[2]::DOUBLE AS nameplate_kbd, shut_in_reason,
       CASE WHEN nameplate_kbd IS NOT NULL THEN greatest(nameplate_kbd - production_kbd, 0) END AS shut_in_kbd,
       TRY_CAST(round(TRY_CAST(numerals[1] AS DECIMAL(38, 24)), 3) AS DECIMAL(10, 3)) AS rounded_production,
       TRY_CAST(round(TRY_CAST(numerals[2] AS DECIMAL(38, 24)), 3) AS DECIMAL(10, 3)) AS rounded_nameplate,
       CASE WHEN report_month IS NULL THEN 'bad_month'
            WHEN field_name IS NULL THEN 'missing_field_name'
            WHEN production_kbd IS NULL THEN 'non_numeric'
            WHEN production_kbd < 0 THEN 'below_minimum'
            WHEN production_kbd > 2000 THEN 'above_maximum' END AS reject_reason,
       month_text, name_texts[1] AS spelling, figure_texts[1] AS production_text
FROM read_reports
WHERE origin IN ('field line', 'field file')
