-- uses: monthly_production_price, quota_compliance, national_shut_in_monthly
WITH territories AS (
    SELECT territory FROM national_production
    UNION SELECT territory FROM production_quotas
    UNION SELECT territory FROM production_by_field
), production AS (
    SELECT DISTINCT ON (territory) territory, production_month, production_kbd,
           coalesce(yoy_change_pct, 0) AS yoy_change_pct, nullif(brent_price_usd, 0) AS brent_price_usd
    FROM monthly_production_price
    WHERE production_kbd IS NOT NULL AND year(production_month) BETWEEN 2015 AND 2025
    ORDER BY production_month DESC
), compliance AS (
    SELECT DISTINCT ON (territory) territory, quota_month, actual_kbd, compliance_pct
    FROM quota_compliance
    WHERE actual_kbd IS NOT NULL
    ORDER BY quota_month DESC
), shut_in AS (
    SELECT DISTINCT ON (territory) territory, production_month AS shutin_month, total_shutin_kbd, national_shutin_pct
    FROM national_shut_in_monthly
    WHERE national_shutin_pct IS NOT NULL AND year(production_month) BETWEEN 2015 AND 2025
    ORDER BY production_month DESC
)
SELECT *
FROM territories
LEFT JOIN production USING (territory)
LEFT JOIN compliance USING (territory)
LEFT JOIN shut_in USING (territory)
