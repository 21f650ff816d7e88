WITH counted (table_name, row_count, broken) AS (
    SELECT 'spot_prices', count(*), MAP {
        'null_series_id': count(*) - count(series_id),
        'null_price_date': count(*) - count(price_date),
        'null_price_usd': count(*) - count(price_usd),
        'mid_month_date': count(*) FILTER (day(price_date) > 1),
        'repeated_key': count(*) - count(DISTINCT (series_id, price_date))}
    FROM spot_prices
    UNION ALL
    SELECT 'national_production', count(*), MAP {
        'null_territory': count(*) - count(territory),
        'null_production_month': count(*) - count(production_month),
        'mid_month_date': count(*) FILTER (day(production_month) > 1),
        'repeated_key': count(*) - count(DISTINCT (territory, production_month))}
    FROM national_production
    UNION ALL
    SELECT 'production_quotas', count(*), MAP {
        'null_territory': count(*) - count(territory),
        'null_quota_month': count(*) - count(quota_month),
        'mid_month_date': count(*) FILTER (day(quota_month) > 1),
        'repeated_key': count(*) - count(DISTINCT (territory, quota_month))}
    FROM production_quotas
    UNION ALL
    SELECT 'production_by_field', count(*), MAP {
        'null_territory': count(*) - count(territory),
        'null_production_month': count(*) - count(production_month),
        'null_field_name': count(*) - count(field_name),
        'field_name_length': count(*) FILTER (length(field_name) > 100),
        'operator_length': count(*) FILTER (length(operator) > 100),
        'crude_grade_length': count(*) FILTER (length(crude_grade) > 50),
        'shut_in_reason_length': count(*) FILTER (length(shut_in_reason) > 200),
        'mid_month_date': count(*) FILTER (day(production_month) > 1),
        'repeated_key': count(*) - count(DISTINCT (territory, production_month, field_name))}
    FROM production_by_field
)
SELECT table_name, unnest(map_keys(broken)) AS rule, row_count, unnest(map_values(broken)) AS violation_count
FROM counted
