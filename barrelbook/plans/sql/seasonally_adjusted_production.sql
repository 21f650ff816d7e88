WITH positive AS (
    SELECT territory, production_month, production_kbd FROM national_production WHERE production_kbd > 0
), trends AS (
    SELECT c.territory, c.production_month, c.production_kbd, month(c.production_month) AS season,
           CASE WHEN count(*) = 13 THEN sum(n.production_kbd::DOUBLE / IF(abs(away) = 6, 24, 12)) END AS trend_kbd
    FROM (SELECT *, unnest(range(-6, 7))::INTEGER AS away FROM positive) c
    JOIN positive n ON n.territory = c.territory AND n.production_month = c.production_month + to_months(away)
    GROUP BY ALL
), indexes AS (
    SELECT territory, season, CASE WHEN count(raw) OVER whole = 12 THEN raw / avg(raw) OVER whole END AS seasonal_index
    FROM (SELECT territory, season, avg(production_kbd / trend_kbd) AS raw FROM trends GROUP BY ALL)
    WINDOW whole AS (PARTITION BY territory)
)
SELECT territory, production_month, production_kbd, trend_kbd, seasonal_index,
       production_kbd / seasonal_index AS adjusted_kbd
FROM trends JOIN indexes USING (territory, season)
