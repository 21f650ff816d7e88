-- uses: load_prices, load_national_production, load_quotas, loaded_fields
WITH loaded (table_name, month, is_tagged, created_at, measure) AS (
    SELECT 'spot_prices', price_date, source = 'EIA', created_at, price_usd FROM load_prices
    UNION ALL
    SELECT 'national_production', production_month, source = 'EIA', created_at, production_kbd
    FROM load_national_production
    UNION ALL
    SELECT 'production_quotas', quota_month, source = 'OPEC', created_at, actual_kbd FROM load_quotas
    UNION ALL
    SELECT 'production_by_field', production_month, source = 'NUPRC', created_at, production_kbd FROM loaded_fields
)
SELECT table_name, year(month)::INTEGER AS year, count(*) AS row_count, count(*) FILTER (is_tagged) AS loaded_rows,
       count(*) FILTER (created_at = TIMESTAMP '2027-01-01') AS new_rows, sum(measure)::DECIMAL(24, 3) AS measure_total
FROM loaded
GROUP BY ALL
