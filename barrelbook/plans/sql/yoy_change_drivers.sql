WITH current AS (
    SELECT territory, field_name, production_month, production_kbd AS new_kbd
    FROM production_by_field
    WHERE production_kbd IS NOT NULL
), earlier AS (
    SELECT territory, field_name, (production_month + INTERVAL 12 MONTH)::DATE AS production_month, new_kbd AS old_kbd
    FROM current
)
SELECT territory, production_month, (sum(new_kbd) - sum(old_kbd))::DECIMAL(20, 3) AS change_kbd,
       coalesce(sum(new_kbd - old_kbd) FILTER (new_kbd > old_kbd), 0)::DECIMAL(20, 3) AS rising_kbd,
       coalesce(sum(old_kbd - new_kbd) FILTER (new_kbd < old_kbd), 0)::DECIMAL(20, 3) AS falling_kbd,
       coalesce(sum(new_kbd) FILTER (old_kbd IS NULL), 0)::DECIMAL(20, 3) AS entered_kbd,
       coalesce(sum(old_kbd) FILTER (new_kbd IS NULL), 0)::DECIMAL(20, 3) AS left_kbd,
       first(field_name ORDER BY old_kbd - new_kbd DESC, field_name) FILTER (new_kbd < old_kbd) AS biggest_faller
FROM current FULL JOIN earlier USING (territory, field_name, production_month)
GROUP BY territory, production_month
HAVING change_kbd IS NOT NULL
