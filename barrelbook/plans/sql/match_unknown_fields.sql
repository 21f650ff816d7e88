-- uses: reported_field_names, name_alphabet
WITH names AS (
    SELECT *, translate(field_name, (SELECT letters FROM name_alphabet), (SELECT codes FROM name_alphabet)) AS coded
    FROM reported_field_names
    FULL JOIN (SELECT DISTINCT territory, field_name, true AS is_stored FROM production_by_field)
        USING (territory, field_name)
)
SELECT u.territory, u.field_name, u.line_count, s.field_name AS suggested_name,
       levenshtein(u.coded, s.coded)::INTEGER AS distance
FROM names u LEFT JOIN names s ON s.is_stored AND s.territory = u.territory AND levenshtein(u.coded, s.coded) <= 2
WHERE u.is_stored IS NULL
QUALIFY row_number() OVER (PARTITION BY u.territory, u.field_name ORDER BY distance, suggested_name) = 1
