-- uses: top_fields_recent
SELECT territory,
       (row_number() OVER (PARTITION BY territory ORDER BY avg_production_kbd NULLS LAST, position))::INTEGER AS bar_no,
       field_name, operator, crude_grade, avg_production_kbd, avg_shut_in_kbd
FROM top_fields_recent
WHERE position <= 10
