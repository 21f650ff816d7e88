-- uses: national_shut_in_monthly, loaded_fields
WITH afterwards AS (
    SELECT territory, production_month,
           round(sum(production_kbd), 2)::DECIMAL(20, 2) AS total_production_kbd,
           round(sum(nameplate_kbd), 2)::DECIMAL(20, 2) AS total_nameplate_kbd,
           round(sum(shut_in_kbd), 2)::DECIMAL(20, 2) AS total_shutin_kbd,
           round((sum(shut_in_kbd) * 10000000)::BIGINT // nullif(sum(nameplate_kbd) * 1000, 0)::BIGINT * 0.01, 1)
               ::DECIMAL(20, 1) AS national_shutin_pct,
           count(DISTINCT field_name) AS fields_reporting
    FROM loaded_fields
    WHERE nameplate_kbd IS NOT NULL
    GROUP BY ALL
)
SELECT territory, production_month,
       CASE WHEN b.territory IS NULL THEN 'added' WHEN a.territory IS NULL THEN 'removed' ELSE 'restated' END AS change,
       b.total_shutin_kbd AS old_shutin_kbd, a.* EXCLUDE (territory, production_month)
FROM (FROM national_shut_in_monthly EXCEPT FROM afterwards) b
FULL JOIN (FROM afterwards EXCEPT FROM national_shut_in_monthly) a USING (territory, production_month)
