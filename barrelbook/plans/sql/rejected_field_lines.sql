-- uses: screened_fields
SELECT id AS line_id, territory, reject_reason,
       CASE reject_reason WHEN 'bad_month' THEN month_text
                          WHEN 'missing_field_name' THEN spelling ELSE production_text END AS offending_text
FROM screened_fields
WHERE origin = 'field line' AND reject_reason IS NOT NULL
