-- Field and quota reports as written, from lines and from files. Figure 1 is production or the quota, and
-- figure 2 the nameplate or the actual output.
-- uses: file_records
SELECT 'field line' AS origin, line_id AS id, NULL::INTEGER AS record_no, territory, received_at,
       production_month AS month_text, [production_kbd, nameplate_kbd] AS figure_texts,
       [field_name, operator, crude_grade] AS name_texts, shut_in_reason AS reason_text
FROM field_lines
UNION ALL
SELECT 'quota line', line_id, NULL, territory, received_at, quota_month, [quota_kbd, actual_kbd], NULL, NULL
FROM quota_lines
UNION ALL
SELECT 'field file', file_id, record_no, series_key, NULL, cells[list_position(names, 'production_month')],
       [cells[list_position(names, name)] FOR name IN ['production_kbd', 'nameplate_kbd']],
       [cells[list_position(names, name)] FOR name IN ['field_name', 'operator', 'crude_grade']],
       cells[list_position(names, 'shut_in_reason')]
FROM file_records
WHERE feed = 'field' AND layer = 'raw' AND list_has_all(
    names, ['production_month', 'field_name', 'operator', 'crude_grade', 'production_kbd', 'nameplate_kbd'])
UNION ALL
SELECT 'quota file', file_id, record_no, series_key, NULL, cells[list_position(names, 'quota_month')],
       [cells[list_position(names, name)] FOR name IN ['quota_kbd', 'actual_kbd']], NULL, NULL
FROM file_records
WHERE feed = 'quota' AND layer = 'raw' AND list_has_all(names, ['quota_month', 'quota_kbd', 'actual_kbd'])
