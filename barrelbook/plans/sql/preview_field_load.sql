-- uses: winning_field_lines
WITH compared AS (
    SELECT territory, production_month, field_name, id, s.territory IS NULL AS is_new,
           concat_ws(',',
               CASE WHEN w.operator IS DISTINCT FROM s.operator THEN 'operator' END,
               CASE WHEN w.crude_grade IS DISTINCT FROM s.crude_grade THEN 'crude_grade' END,
               CASE WHEN w.production_kbd IS DISTINCT FROM s.production_kbd THEN 'production_kbd' END,
               CASE WHEN w.nameplate_kbd IS DISTINCT FROM s.nameplate_kbd THEN 'nameplate_kbd' END,
               CASE WHEN w.shut_in_reason IS DISTINCT FROM s.shut_in_reason THEN 'shut_in_reason' END) AS differing,
           s.production_kbd AS old_production_kbd, w.production_kbd AS new_production_kbd
    FROM winning_field_lines w LEFT JOIN production_by_field s USING (territory, production_month, field_name)
)
SELECT territory, production_month, field_name, id AS line_id,
       CASE WHEN is_new THEN 'insert' WHEN differing <> '' THEN 'update' ELSE 'unchanged' END AS action,
       CASE WHEN is_new THEN '' ELSE differing END AS changed_columns, old_production_kbd, new_production_kbd
FROM compared
