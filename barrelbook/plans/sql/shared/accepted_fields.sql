-- The cleaned field reports that fit the field table, rounded.
-- uses: screened_fields
SELECT origin, id, record_no, territory, received_at, production_month, field_name, operator, crude_grade,
       rounded_production AS production_kbd, rounded_nameplate AS nameplate_kbd, shut_in_reason
FROM screened_fields
WHERE reject_reason IS NULL AND (nameplate_kbd IS NULL OR rounded_nameplate IS NOT NULL)
  AND (length(field_name) > 100 OR length(operator) > 100 OR length(crude_grade) > 50
       OR length(shut_in_reason) > 200) IS NOT TRUE
