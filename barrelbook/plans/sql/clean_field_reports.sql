-- uses: screened_fields
SELECT id AS line_id, territory, production_month, field_name, operator, crude_grade,
       production_kbd, nameplate_kbd, shut_in_reason, shut_in_kbd
FROM screened_fields
WHERE origin = 'field line' AND reject_reason IS NULL
