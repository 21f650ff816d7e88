-- uses: field_barrels
WITH causes AS (
    SELECT territory, year,
           coalesce(nullif(lower(regexp_replace(split_part(shut_in_reason, ':', 1),
                                                '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')), ''),
                    'unstated') AS cause,
           count(*) AS field_months, count(DISTINCT field_name) AS field_count, sum(offline * days) AS lost
    FROM field_barrels
    WHERE nameplate_kbd > production_kbd
    GROUP BY ALL
)
SELECT * EXCLUDE (lost), (lost::BIGINT * 0.001)::DECIMAL(24, 3) AS lost_kbbl,
       round((lost * 10000 // sum(lost) OVER (PARTITION BY territory, year))::BIGINT * 0.01, 1)::DECIMAL(4, 1)
           AS share_pct
FROM causes
