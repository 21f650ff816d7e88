-- uses: top_fields_recent
SELECT territory, position, field_name, coalesce(avg_shut_in_pct, 0) AS shut_in_pct,
       CASE WHEN shut_in_pct > 25 THEN 'high' WHEN shut_in_pct > 10 THEN 'medium' ELSE 'low' END AS severity,
       CASE WHEN shut_in_pct > 0 THEN shut_in_pct::VARCHAR || '%' ELSE chr(8212) END AS label
FROM top_fields_recent
WHERE position <= 7
