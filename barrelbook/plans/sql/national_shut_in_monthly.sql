-- uses: field_barrels
SELECT territory, production_month,
       round(sum(production_kbd), 2)::DECIMAL(20, 2) AS total_production_kbd,
       round(sum(nameplate_kbd), 2)::DECIMAL(20, 2) AS total_nameplate_kbd,
       round(sum(offline)::BIGINT * 0.001, 2)::DECIMAL(20, 2) AS total_shutin_kbd,
       round((sum(offline) * 10000 // nullif(sum(capacity), 0))::BIGINT * 0.01, 1)::DECIMAL(20, 1)
           AS national_shutin_pct,
       count(DISTINCT field_name) AS fields_reporting
FROM field_barrels
WHERE nameplate_kbd IS NOT NULL
GROUP BY ALL
