-- Reports with their month and its form, their figures as numerals, and their cleaned names and reason.
-- uses: reports
WITH stripped AS (
    SELECT *, [nullif(regexp_replace(text, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), '')
               FOR text IN [month_text, reason_text] || figure_texts || coalesce(name_texts, [])] AS texts
    FROM reports
), shaped AS (
    SELECT *, CASE
        WHEN texts[1] SIMILAR TO '\d{4}-\d\d?' THEN ['year_month', texts[1] || '-1']
        WHEN texts[1] SIMILAR TO '\d{4}-\d\d?-\d\d?' THEN ['date', texts[1]]
        WHEN texts[1] SIMILAR TO '\d\d?/\d{4}' THEN ['month_slash_year', replace(texts[1], '/', '/1/')]
        WHEN texts[1] SIMILAR TO '[A-Za-z]{3}-\d{4}' THEN ['short_name', '1 ' || replace(texts[1], '-', ' ')]
        WHEN texts[1] SIMILAR TO '([A-Za-z]{4,}|[Mm][Aa][Yy]) \d{4}' THEN ['long_name', texts[1]]
        WHEN texts[1] SIMILAR TO '[A-Za-z]{3} \d{4}' THEN ['fallback', '1 ' || texts[1]]
        WHEN texts[1] SIMILAR TO '\d{4}/\d\d?/\d\d?|\d\d?/\d\d?/\d{4}|\d\d? [A-Za-z]{3} \d{4}'
            THEN ['fallback', regexp_replace(texts[1], '^(\d{4})/(\d+)/', '\1-\2-')]
        WHEN texts[1] SIMILAR TO '\d{4}-\d\d?-\d\d? \d\d:\d\d:\d\d' THEN ['fallback', texts[1]]
    END AS shape
    FROM stripped
)
SELECT * EXCLUDE (texts, shape),
       date_trunc('month', try_strptime(shape[2], ['%Y-%m-%d', '%m/%d/%Y', '%d %b %Y', '%B %Y', '%Y-%m-%d %H:%M:%S']))
           ::DATE AS report_month,
       CASE WHEN texts[1] IS NULL THEN 'blank' WHEN report_month IS NULL THEN 'unreadable' ELSE shape[1] END AS form,
       texts[2] AS shut_in_reason,
       [CASE WHEN text SIMILAR TO '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?' AND isfinite(TRY_CAST(text AS DOUBLE))
             THEN text END
        FOR text IN texts[3:4]] AS numerals,
       [array_to_string([upper(run[1]) || lower(run[2:]) FOR run IN regexp_extract_all(text, '\pL+|\PL+')], '')
        FOR text IN texts[5:7]] AS names
FROM shaped
