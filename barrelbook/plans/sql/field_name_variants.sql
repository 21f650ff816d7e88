-- uses: screened_fields
SELECT territory, field_name, count(*) AS spelling_count, sum(lines)::BIGINT AS line_count,
       first(spelling ORDER BY lines DESC, spelling) AS commonest_spelling, max(lines) AS commonest_count
FROM (SELECT territory, field_name, spelling, count(*) AS lines
      FROM screened_fields
      WHERE origin = 'field line' AND field_name IS NOT NULL
      GROUP BY ALL)
GROUP BY ALL
HAVING count(*) > 1
