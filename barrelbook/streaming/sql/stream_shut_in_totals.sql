-- uses: winning_field_lines
SELECT territory, production_month,
       round(sum(production_kbd), 2)::DECIMAL(20, 2) AS total_production_kbd,
       round(sum(nameplate_kbd), 2)::DECIMAL(20, 2) AS total_nameplate_kbd,
       round(sum(shut_in_kbd), 2)::DECIMAL(20, 2) AS total_shutin_kbd,
       round((sum(shut_in_kbd) * 10000000)::BIGINT // nullif(sum(nameplate_kbd) * 1000, 0)::BIGINT * 0.01, 1)
           ::DECIMAL(20, 1) AS national_shutin_pct,
       count(*) AS fields_reporting
FROM (SELECT *, greatest(nameplate_kbd - production_kbd, 0) AS shut_in_kbd FROM winning_field_lines)
WHERE nameplate_kbd IS NOT NULL
GROUP BY ALL
