-- uses: screened_fields
SELECT id AS file_id, record_no, territory, production_month, field_name, operator, crude_grade,
       production_kbd, nameplate_kbd, shut_in_reason, shut_in_kbd
FROM screened_fields
WHERE origin = 'field file' AND reject_reason IS NULL
