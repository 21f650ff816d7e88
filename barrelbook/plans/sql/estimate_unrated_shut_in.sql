-- uses: field_barrels
WITH shown AS (
    SELECT *, max(production_kbd) OVER (PARTITION BY territory, field_name ORDER BY production_month
                                        RANGE INTERVAL 11 MONTH PRECEDING) AS shown_kbd
    FROM field_barrels
    WHERE production_kbd IS NOT NULL
)
SELECT territory, production_month, count(*) - count(capacity) AS unrated_fields,
       (sum(production_kbd) FILTER (capacity IS NULL))::DECIMAL(20, 3) AS unrated_kbd,
       (sum(shown_kbd - production_kbd) FILTER (capacity IS NULL))::DECIMAL(20, 3) AS implied_shut_in_kbd,
       round((sum(if(capacity IS NULL, 0, produced)) * 10000 // nullif(sum(produced), 0))::BIGINT * 0.01, 1)
           ::DECIMAL(20, 1) AS coverage_pct
FROM shown
GROUP BY territory, production_month
HAVING unrated_fields > 0
