-- uses: file_headers
WITH templates AS (
    SELECT *, CASE feed
        WHEN 'field'
            THEN ['production_month', 'field_name', 'operator', 'crude_grade', 'production_kbd', 'nameplate_kbd']
        WHEN 'quota' THEN ['quota_month', 'quota_kbd', 'actual_kbd']
        ELSE ['period', 'value'] END AS required
    FROM file_headers
    WHERE layer = 'raw' AND feed IN ('field', 'quota', 'price', 'production')
)
SELECT file_id, feed, list_has_all(names, required) AS accepted,
       coalesce(array_to_string([name FOR name IN required IF name NOT IN names], ','), '') AS missing_columns,
       coalesce(array_to_string(
           [name FOR name IN names IF name NOT IN required AND NOT (feed = 'field' AND name = 'shut_in_reason')], ','
       ), '') AS extra_columns
FROM templates
