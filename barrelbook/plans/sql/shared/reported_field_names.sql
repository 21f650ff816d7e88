-- uses: screened_fields
SELECT territory, field_name, count(*) AS line_count
FROM screened_fields
WHERE origin = 'field line' AND field_name IS NOT NULL
GROUP BY ALL
