-- uses: marker_prices
SELECT territory, production_month, production_kbd, brent_price_usd,
       CASE WHEN min(production_kbd) OVER recent < max(production_kbd) OVER recent
             AND min(brent_price_usd) OVER recent < max(brent_price_usd) OVER recent
            THEN round(corr(production_kbd, brent_price_usd) OVER recent, 4) END::DECIMAL(5, 4) AS rolling_12m_corr
FROM national_production JOIN marker_prices USING (production_month)
WHERE production_kbd IS NOT NULL
WINDOW recent AS (PARTITION BY territory ORDER BY production_month ROWS 11 PRECEDING)
