-- uses: shut_in_episodes
WITH lengths AS (
    SELECT coalesce(nullif(lower(regexp_replace(split_part(first_reason, ':', 1),
                                                '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')), ''),
                    'unstated') AS cause,
           months, count(later.field_name) AS recovered, count(*) - count(later.field_name) AS unresolved
    FROM shut_in_episodes AS spell
    LEFT JOIN production_by_field AS later
        ON (later.territory, later.field_name) = (spell.territory, spell.field_name)
       AND later.production_month = spell.end_month + INTERVAL 1 MONTH
       AND later.nameplate_kbd > 0 AND later.production_kbd IS NOT NULL
    GROUP BY ALL
), exposed AS (
    SELECT *, (sum(recovered + unresolved) OVER longest_first - unresolved)::BIGINT AS at_risk
    FROM lengths
    WINDOW longest_first AS (PARTITION BY cause ORDER BY months DESC)
)
SELECT *, product(1 - recovered / greatest(at_risk, 1)) OVER (PARTITION BY cause ORDER BY months) AS still_offline
FROM exposed
