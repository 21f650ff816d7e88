-- The cells of every non-empty line of every file. The header is record 0.
WITH lines AS (
    SELECT file_id, unnest(found) AS line, generate_subscripts(found, 1) AS line_no
    FROM (SELECT file_id,
                 regexp_extract_all(regexp_replace(content, '^\x{FEFF}', '') || chr(10),
                                    '("([^"]|"")*")?[^,\n]*(,("([^"]|"")*")?[^,\n]*)*\n') AS found
          FROM report_files)
)
SELECT file_id, (row_number() OVER (PARTITION BY file_id ORDER BY line_no) - 1)::INTEGER AS record_no,
       [CASE WHEN cell LIKE '"%"' THEN replace(cell[2:-2], '""', '"') ELSE cell END
        FOR cell IN regexp_extract_all(',' || regexp_replace(line, '\r?\n$', ''), ',(("([^"]|"")*")?[^,]*)', 1)]
           AS cells
FROM lines
WHERE NOT regexp_full_match(line, '\r?\n')
