-- uses: field_barrels, marker_prices
SELECT operator, year, (sum(offline * days)::BIGINT * 0.001)::DECIMAL(24, 3) AS lost_kbbl,
       (coalesce(sum(offline * days) FILTER (brent_price_usd IS NULL), 0)::BIGINT * 0.001)::DECIMAL(24, 3)
           AS unpriced_kbbl,
       sum((offline * days)::DECIMAL(20, 0) * brent_price_usd)::DECIMAL(32, 2) AS deferred_usd
FROM field_barrels LEFT JOIN marker_prices USING (production_month)
WHERE nameplate_kbd > production_kbd
GROUP BY ALL
