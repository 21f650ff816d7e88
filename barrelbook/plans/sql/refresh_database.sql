-- uses: winning_fetches, winning_quotas, accepted_fields
WITH stored (table_name, series, month, field, measure) AS (
    SELECT 'spot_prices', series_id, price_date, '', price_usd FROM spot_prices
    UNION ALL SELECT 'national_production', territory, production_month, '', production_kbd FROM national_production
    UNION ALL SELECT 'production_quotas', territory, quota_month, '', actual_kbd FROM production_quotas
    UNION ALL
    SELECT 'production_by_field', territory, production_month, field_name, production_kbd FROM production_by_field
), batch (table_name, series, month, field, measure) AS (
    SELECT CASE feed WHEN 'price' THEN 'spot_prices' ELSE 'national_production' END, series_key, period, '', value
    FROM winning_fetches
    UNION ALL
    SELECT 'production_quotas', territory, quota_month, '', actual_kbd FROM winning_quotas WHERE origin = 'quota file'
    UNION ALL
    SELECT 'production_by_field', territory, production_month, field_name, last(production_kbd ORDER BY id, record_no)
    FROM accepted_fields
    WHERE origin = 'field file'
    GROUP BY territory, production_month, field_name
), merged AS (
    SELECT table_name, s.month AS stored_month, b.month AS batch_month,
           CASE WHEN b.month IS NULL THEN s.measure ELSE b.measure END AS measure
    FROM stored s FULL JOIN batch b USING (table_name, series, month, field)
)
SELECT table_name, count(stored_month) AS rows_before,
       count(batch_month) FILTER (stored_month IS NULL) AS keys_inserted,
       count(batch_month) FILTER (stored_month IS NOT NULL) AS keys_matched,
       count(coalesce(stored_month, batch_month)) AS rows_after, sum(measure)::DECIMAL(24, 3) AS measure_total
FROM unnest(['spot_prices', 'national_production', 'production_quotas', 'production_by_field']) AS t(table_name)
LEFT JOIN merged USING (table_name)
GROUP BY table_name
