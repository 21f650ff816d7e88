-- uses: accepted_fields
WITH known AS (
    SELECT *, unnest([DATE '2026-08-01', DATE '2026-10-01', DATE '2026-12-01']) AS as_of
    FROM (SELECT territory, production_month, field_name, production_kbd, id, received_at
          FROM accepted_fields
          WHERE origin = 'field line'
          UNION ALL
          SELECT territory, production_month, field_name, production_kbd, NULL, NULL FROM production_by_field)
), standing AS (
    SELECT * FROM known WHERE id IS NULL OR received_at < as_of
    QUALIFY id IS NOT DISTINCT FROM max(id) OVER (PARTITION BY as_of, territory, production_month, field_name)
)
SELECT as_of, territory, production_month, count(*) AS field_count, count(id) AS reported_count,
       sum(production_kbd)::DECIMAL(20, 3) AS total_production_kbd
FROM standing
GROUP BY ALL
