-- uses: monthly_production_price, national_shut_in_monthly, price_production_rolling
SELECT territory, production_month AS month, t.production_kbd, t.brent_price_usd, yoy_change_pct,
       quota_kbd, actual_kbd, total_shutin_kbd, national_shutin_pct, rolling_12m_corr
FROM monthly_production_price t
FULL JOIN (SELECT *, quota_month AS production_month FROM production_quotas) USING (territory, production_month)
FULL JOIN national_shut_in_monthly USING (territory, production_month)
LEFT JOIN price_production_rolling USING (territory, production_month)
WHERE year(production_month) BETWEEN 2015 AND 2025
