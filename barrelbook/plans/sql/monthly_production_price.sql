-- uses: marker_prices
SELECT territory, production_month, production_kbd, brent_price_usd,
       lag(production_kbd, 12) OVER (PARTITION BY territory ORDER BY production_month) AS production_kbd_prev_year,
       round(((production_kbd - production_kbd_prev_year) * 100)::BIGINT * 100000
             // nullif(production_kbd_prev_year * 100, 0)::BIGINT * 0.001, 2)::DECIMAL(20, 2) AS yoy_change_pct
FROM national_production LEFT JOIN marker_prices USING (production_month)
