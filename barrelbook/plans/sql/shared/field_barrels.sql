-- The field table with its rates in whole barrels a day. DuckDB divides decimals as doubles, so statements that
-- must round exactly divide these integers instead, to one digit more than they keep.
SELECT *, (production_kbd * 1000)::HUGEINT AS produced, (nameplate_kbd * 1000)::HUGEINT AS capacity,
       CASE WHEN capacity > produced THEN capacity - produced WHEN capacity IS NOT NULL THEN 0 END AS offline,
       day(last_day(production_month)) AS days, year(production_month)::INTEGER AS year
FROM production_by_field
