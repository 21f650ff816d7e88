-- uses: price_production_rolling
SELECT territory, production_month, rolling_12m_corr,
       CASE WHEN rolling_12m_corr >= 0.5 THEN 'Strong positive'
            WHEN rolling_12m_corr <= -0.5 THEN 'Strong negative' END AS strength
FROM price_production_rolling
WHERE rolling_12m_corr IS NOT NULL AND year(production_month) BETWEEN 2015 AND 2025
