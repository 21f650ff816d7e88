-- uses: field_barrels
WITH islands AS (
    SELECT *, row_number() OVER (PARTITION BY territory, field_name ORDER BY production_month)
            - row_number() OVER (PARTITION BY territory, field_name, operator ORDER BY production_month) AS island
    FROM field_barrels
    WHERE operator IS NOT NULL
), periods AS (
    SELECT territory, field_name, operator, min(production_month) AS first_month, max(production_month) AS last_month,
           count(*) AS months_reported,
           round((sum(produced) // count(produced))::BIGINT * 0.001, 2)::DECIMAL(12, 2) AS avg_production_kbd
    FROM islands
    GROUP BY territory, field_name, operator, island
)
SELECT territory, field_name, (row_number() OVER in_turn)::INTEGER AS tenure_no, operator,
       lag(operator) OVER in_turn AS previous_operator, first_month, last_month, months_reported, avg_production_kbd,
       last_month = max(last_month) OVER (PARTITION BY territory, field_name) AS is_latest
FROM periods
WINDOW in_turn AS (PARTITION BY territory, field_name ORDER BY first_month)
