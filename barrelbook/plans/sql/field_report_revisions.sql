-- uses: accepted_fields
WITH steps AS (
    SELECT *, production_kbd - lag(production_kbd) OVER same_key AS step
    FROM accepted_fields
    WHERE origin = 'field line'
    WINDOW same_key AS (PARTITION BY territory, production_month, field_name ORDER BY id)
)
SELECT territory, production_month, field_name, count(*) AS line_count, count(nullif(step, 0)) AS revision_count,
       first(production_kbd ORDER BY id) AS first_kbd, last(production_kbd ORDER BY id) AS last_kbd,
       first(step ORDER BY abs(step) DESC NULLS LAST, id)::DECIMAL(10, 3) AS largest_step_kbd
FROM steps
GROUP BY ALL
HAVING revision_count > 0
