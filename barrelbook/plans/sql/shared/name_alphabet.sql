-- DuckDB counts edits in bytes, so names are compared after giving each character in use a one-byte code.
-- uses: reported_field_names
SELECT string_agg(letter, '' ORDER BY code) AS letters,
       string_agg(CASE WHEN code < 128 THEN chr(code) ELSE error('Too many different characters') END, '' ORDER BY code)
           AS codes
FROM (SELECT letter, (row_number() OVER (ORDER BY letter))::INTEGER AS code
      FROM (SELECT DISTINCT unnest(regexp_extract_all(field_name, '(?s).')) AS letter
            FROM (SELECT field_name FROM reported_field_names UNION SELECT field_name FROM production_by_field)))
