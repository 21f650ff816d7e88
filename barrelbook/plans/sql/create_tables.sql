-- uses: field_barrels
SELECT 'production_by_field' AS table_name, count(*) AS row_count, count(DISTINCT territory) AS series_count,
       min(production_month) AS first_month, max(production_month) AS last_month,
       (sum(offline)::BIGINT * 0.001)::DECIMAL(24, 3) AS shut_in_total
FROM field_barrels
UNION ALL
SELECT 'spot_prices', count(*), count(DISTINCT series_id), min(price_date), max(price_date), NULL FROM spot_prices
UNION ALL
SELECT 'national_production', count(*), count(DISTINCT territory), min(production_month), max(production_month), NULL
FROM national_production
UNION ALL
SELECT 'production_quotas', count(*), count(DISTINCT territory), min(quota_month), max(quota_month), NULL
FROM production_quotas
