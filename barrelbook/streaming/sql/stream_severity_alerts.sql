-- uses: winning_field_lines
WITH graded AS (
    SELECT territory, field_name, production_month,
           coalesce(round((greatest(nameplate_kbd - production_kbd, 0) * 1000)::BIGINT * 10000
                          // nullif(nameplate_kbd * 1000, 0)::BIGINT * 0.01, 1), 0)::DECIMAL(20, 1) AS shut_in_pct,
           CASE WHEN shut_in_pct > 25 THEN 3 WHEN shut_in_pct > 10 THEN 2 ELSE 1 END AS band,
           row_number() OVER (PARTITION BY territory, field_name ORDER BY production_month DESC) AS age
    FROM winning_field_lines
)
SELECT territory, field_name, a.production_month, a.shut_in_pct, ['low', 'medium', 'high'][a.band] AS severity,
       b.production_month AS previous_month, ['low', 'medium', 'high'][b.band] AS previous_severity
FROM graded a JOIN graded b USING (territory, field_name)
WHERE a.age = 1 AND b.age = 2 AND a.band > b.band
