-- Each file's column names. Hand-made files may write them loosely.
-- uses: file_rows
SELECT f.file_id, feed, layer, series_key,
       [CASE WHEN feed IN ('field', 'quota')
             THEN replace(lower(regexp_replace(cell, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')), ' ', '_')
             ELSE cell END
        FOR cell IN coalesce(cells, [])] AS names
FROM report_files f LEFT JOIN (SELECT * FROM file_rows WHERE record_no = 0) h ON h.file_id = f.file_id
