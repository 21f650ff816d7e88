-- The data records that have no more cells than their header.
-- uses: file_rows, file_headers
SELECT file_id, record_no, feed, layer, series_key, names,
       [CASE WHEN cell NOT IN ('NA', 'N/A', 'n/a', '#N/A', 'NULL', 'null', 'None', 'NaN', 'nan') THEN cell END
        FOR cell IN cells] AS cells
FROM file_rows JOIN file_headers USING (file_id)
WHERE record_no > 0 AND len(cells) <= len(names)
