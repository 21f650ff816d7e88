-- uses: screened_fields, cleaned_quotas
WITH checked AS (
    SELECT 'field' AS feed, territory, id, [
        CASE WHEN length(field_name) > 100 THEN 'field_name_length' END,
        CASE WHEN length(operator) > 100 THEN 'operator_length' END,
        CASE WHEN length(crude_grade) > 50 THEN 'crude_grade_length' END,
        CASE WHEN length(shut_in_reason) > 200 THEN 'shut_in_reason_length' END,
        CASE WHEN nameplate_kbd IS NOT NULL AND rounded_nameplate IS NULL THEN 'nameplate_overflow' END,
        CASE WHEN id > min(id) OVER (PARTITION BY territory, production_month, field_name) THEN 'repeated_key' END
    ] AS rules
    FROM screened_fields
    WHERE origin = 'field line' AND reject_reason IS NULL
    UNION ALL
    SELECT 'quota', territory, id, [
        CASE WHEN quota_kbd IS NOT NULL AND rounded_quota IS NULL THEN 'quota_overflow' END,
        CASE WHEN actual_kbd IS NOT NULL AND rounded_actual IS NULL THEN 'actual_overflow' END,
        CASE WHEN id > min(id) OVER (PARTITION BY territory, quota_month) THEN 'repeated_key' END
    ]
    FROM cleaned_quotas
    WHERE origin = 'quota line'
)
SELECT feed, territory, rule, count(*) AS line_count, min(id) AS first_line_id
FROM (SELECT feed, territory, id, unnest(rules) AS rule FROM checked)
WHERE rule IS NOT NULL
GROUP BY ALL
