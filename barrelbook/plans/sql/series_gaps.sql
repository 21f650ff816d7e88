WITH stored (table_name, series_key, month) AS (
    SELECT 'spot_prices', series_id, price_date FROM spot_prices
    UNION ALL SELECT 'national_production', territory, production_month FROM national_production
    UNION ALL SELECT 'production_quotas', territory, quota_month FROM production_quotas
), missing AS (
    SELECT table_name, series_key, unnest(generate_series(min(s.month), max(s.month), INTERVAL 1 MONTH))::DATE AS month
    FROM stored s
    GROUP BY table_name, series_key
    EXCEPT
    SELECT * FROM stored
)
SELECT table_name, series_key, min(month) AS gap_start, max(month) AS gap_end, count(*)::INTEGER AS months
FROM (SELECT *, year(month) * 12 + month(month)
                - row_number() OVER (PARTITION BY table_name, series_key ORDER BY month) AS run
      FROM missing)
GROUP BY table_name, series_key, run
