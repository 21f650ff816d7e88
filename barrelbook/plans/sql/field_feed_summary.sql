-- uses: screened_fields
SELECT territory, count(*) AS lines_received, count(*) - count(production_kbd) AS missing_production,
       count(*) FILTER (reject_reason IS NULL) AS row_count,
       min(production_month) FILTER (reject_reason IS NULL) AS first_month,
       max(production_month) FILTER (reject_reason IS NULL) AS last_month,
       count(DISTINCT field_name) FILTER (reject_reason IS NULL) AS field_count
FROM screened_fields
WHERE origin = 'field line'
GROUP BY ALL
