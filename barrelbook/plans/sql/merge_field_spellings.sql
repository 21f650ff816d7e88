-- uses: reported_field_names, name_alphabet
WITH RECURSIVE names AS (
    SELECT *, translate(field_name, (SELECT letters FROM name_alphabet), (SELECT codes FROM name_alphabet)) AS coded
    FROM reported_field_names
), links AS (
    SELECT territory, a.field_name AS member, b.field_name AS neighbour
    FROM names a JOIN names b USING (territory)
    WHERE levenshtein(a.coded, b.coded) = 1
), reach (territory, field_name, member) AS (
    SELECT territory, field_name, field_name FROM names
    UNION
    SELECT territory, field_name, neighbour FROM reach JOIN links USING (territory, member)
)
SELECT n.territory, n.field_name, n.line_count,
       first(member ORDER BY m.line_count DESC, member) AS canonical_name, count(*) AS cluster_size
FROM names n
JOIN reach r ON r.territory = n.territory AND r.field_name = n.field_name
JOIN names m ON m.territory = r.territory AND m.field_name = r.member
GROUP BY ALL
