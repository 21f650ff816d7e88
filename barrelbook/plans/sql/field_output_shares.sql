-- uses: field_barrels
SELECT territory, year, field_name, (barrels::BIGINT * 0.001)::DECIMAL(24, 3) AS produced_kbbl,
       (row_number() OVER largest_first)::INTEGER AS position,
       round((barrels * 10000000 // sum(barrels) OVER whole)::BIGINT * 0.00001, 4)::DECIMAL(7, 4) AS share_pct,
       round((sum(barrels) OVER largest_first * 10000000 // sum(barrels) OVER whole)::BIGINT * 0.00001, 4)
           ::DECIMAL(7, 4) AS cumulative_pct
FROM (SELECT territory, year, field_name, sum(produced * days) AS barrels
      FROM field_barrels
      WHERE produced > 0
      GROUP BY ALL)
WINDOW whole AS (PARTITION BY territory, year),
       largest_first AS (PARTITION BY territory, year ORDER BY barrels DESC, field_name)
