-- uses: field_barrels
SELECT ['territory_grade', 'territory', 'grade', 'total'][grouping(territory, crude_grade) + 1] AS level,
       year, territory, crude_grade,
       (sum(produced * days)::BIGINT * 0.001)::DECIMAL(24, 3) AS produced_kbbl,
       (sum(offline * days)::BIGINT * 0.001)::DECIMAL(24, 3) AS lost_kbbl,
       count(DISTINCT (territory, field_name)) AS field_count
FROM field_barrels
GROUP BY year, CUBE (territory, crude_grade)
