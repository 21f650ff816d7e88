-- The trend is taken out of both sides first, which leaves a regression on one variable.
-- uses: marker_prices
WITH points AS (
    SELECT territory, ln(production_kbd) AS y, ln(brent_price_usd) AS p,
           date_diff('month', DATE '2010-01-01', n.production_month) / 12 AS t
    FROM national_production n JOIN marker_prices m ON m.production_month = n.production_month - INTERVAL 3 MONTH
    WHERE production_kbd > 0 AND brent_price_usd > 0
), detrended AS (
    SELECT *, y - t * regr_slope(y, t) OVER whole AS y_rest, p - t * regr_slope(p, t) OVER whole AS p_rest
    FROM points
    WINDOW whole AS (PARTITION BY territory)
    QUALIFY count(*) OVER whole >= 24
), sloped AS (
    SELECT *, CASE WHEN min(p) OVER whole < max(p) OVER whole AND regr_r2(p, t) OVER whole < 1 - 1e-12
                   THEN regr_slope(y_rest, p_rest) OVER whole END AS elasticity
    FROM detrended
    WINDOW whole AS (PARTITION BY territory)
)
SELECT territory, count(*) AS observations, regr_intercept(y - elasticity * p, t) AS intercept, elasticity,
       regr_slope(y - elasticity * p, t) AS yearly_trend,
       CASE WHEN min(y) < max(y) THEN 1 - var_pop(y_rest - elasticity * p_rest) / var_pop(y) END AS r_squared
FROM sloped
GROUP BY territory, elasticity
