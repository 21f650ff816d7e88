-- uses: marker_prices
WITH output_changes AS (
    SELECT a.territory, a.production_month,
           (a.production_kbd * 100)::BIGINT / (b.production_kbd * 100)::BIGINT - 1 AS change
    FROM national_production a
    JOIN national_production b
        ON b.territory = a.territory AND b.production_month = a.production_month - INTERVAL 1 MONTH
    WHERE a.production_kbd > 0 AND b.production_kbd > 0
), price_changes AS (
    SELECT a.production_month, unnest(range(13))::INTEGER AS lag_months,
           (a.brent_price_usd * 100)::BIGINT / (b.brent_price_usd * 100)::BIGINT - 1 AS change
    FROM marker_prices a JOIN marker_prices b ON b.production_month = a.production_month - INTERVAL 1 MONTH
    WHERE a.brent_price_usd > 0 AND b.brent_price_usd > 0
)
SELECT territory, lag_months, count(*) AS pair_count,
       CASE WHEN count(DISTINCT o.change) > 1 AND count(DISTINCT p.change) > 1
            THEN corr(o.change, p.change) END AS correlation
FROM output_changes o JOIN price_changes p ON o.production_month = p.production_month + to_months(lag_months)
GROUP BY ALL
