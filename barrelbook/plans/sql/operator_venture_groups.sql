WITH RECURSIVE stakes AS (
    SELECT territory, field_name, operator, regexp_replace(piece, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS firm
    FROM (SELECT DISTINCT territory, field_name, operator, unnest(string_split(operator, '/')) AS piece
          FROM production_by_field)
    WHERE firm <> ''
), partners AS (
    SELECT DISTINCT operator, firm FROM stakes
), reach (firm, other) AS (
    SELECT firm, firm FROM partners
    UNION
    SELECT reach.firm, b.firm FROM reach JOIN partners a ON a.firm = other JOIN partners b ON b.operator = a.operator
), members AS (
    SELECT firm, min(other) AS group_name, count(*) AS group_size FROM reach GROUP BY firm
)
SELECT DISTINCT firm, group_name, group_size,
       count(DISTINCT (territory, field_name)) OVER (PARTITION BY firm) AS field_count,
       count(DISTINCT (territory, field_name)) OVER (PARTITION BY group_name) AS group_field_count
FROM stakes JOIN members USING (firm)
