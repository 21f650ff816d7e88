-- The field table after a load of the field lines.
-- uses: winning_field_lines
WITH merged AS (
    SELECT w.* EXCLUDE (origin, id, record_no, received_at), 'NUPRC' AS source, s.created_at, id AS line_id
    FROM winning_field_lines w JOIN production_by_field s USING (territory, production_month, field_name)
    UNION ALL BY NAME
    SELECT * EXCLUDE (origin, id, record_no, received_at), 'NUPRC' AS source,
           TIMESTAMP '2027-01-01' AS created_at, id AS line_id
    FROM winning_field_lines ANTI JOIN production_by_field USING (territory, production_month, field_name)
    UNION ALL BY NAME
    SELECT * FROM production_by_field ANTI JOIN winning_field_lines USING (territory, production_month, field_name)
)
SELECT territory, production_month, field_name, operator, crude_grade, production_kbd, nameplate_kbd,
       CASE WHEN nameplate_kbd > production_kbd THEN nameplate_kbd - production_kbd
            WHEN nameplate_kbd IS NOT NULL THEN 0 END::DECIMAL(10, 3) AS shut_in_kbd,
       shut_in_reason, source, created_at, line_id
FROM merged
