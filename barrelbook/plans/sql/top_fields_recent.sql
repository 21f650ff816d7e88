-- uses: field_barrels
WITH averages AS (
    SELECT territory, field_name, operator, crude_grade,
           round((sum(produced) // count(produced))::BIGINT * 0.001, 2)::DECIMAL(12, 2) AS avg_production_kbd,
           round((sum(offline) // count(offline))::BIGINT * 0.001, 2)::DECIMAL(12, 2) AS avg_shut_in_kbd,
           round((sum(capacity) // count(capacity))::BIGINT * 0.001, 2)::DECIMAL(12, 2) AS avg_nameplate_kbd,
           round((sum(offline) * 10000 // nullif(sum(capacity), 0))::BIGINT * 0.01, 1)::DECIMAL(20, 1)
               AS avg_shut_in_pct,
           count(*) AS months_reported
    FROM field_barrels
    WHERE production_month >= DATE '2025-05-01'
    GROUP BY ALL
)
SELECT territory,
       (row_number() OVER (PARTITION BY territory ORDER BY avg_production_kbd DESC NULLS FIRST,
                           field_name, operator NULLS LAST, crude_grade NULLS LAST))::INTEGER AS position,
       * EXCLUDE (territory)
FROM averages
