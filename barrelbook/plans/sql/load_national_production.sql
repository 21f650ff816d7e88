-- uses: winning_series_lines
SELECT coalesce(territory, series_key) AS territory, coalesce(production_month, period) AS production_month,
       coalesce(rounded_value, production_kbd) AS production_kbd,
       CASE WHEN period IS NULL THEN source ELSE 'EIA' END AS source,
       CASE WHEN s.territory IS NULL THEN TIMESTAMP '2027-01-01' ELSE created_at END AS created_at
FROM national_production s
FULL JOIN (FROM winning_series_lines WHERE feed = 'production') ON series_key = territory AND period = production_month
