-- uses: marker_prices
SELECT territory, field_name, production_month, (row_number() OVER recent)::INTEGER AS observation_no,
       min(production_month) OVER recent AS window_start, (count(*) OVER recent)::INTEGER AS pair_count,
       CASE WHEN min(production_kbd) OVER recent < max(production_kbd) OVER recent
             AND min(brent_price_usd) OVER recent < max(brent_price_usd) OVER recent
            THEN round(corr(production_kbd, brent_price_usd) OVER recent, 4) END::DECIMAL(5, 4) AS rolling_12m_corr
FROM production_by_field JOIN marker_prices USING (production_month)
WHERE production_kbd IS NOT NULL
WINDOW recent AS (PARTITION BY territory, field_name ORDER BY production_month ROWS 11 PRECEDING)
