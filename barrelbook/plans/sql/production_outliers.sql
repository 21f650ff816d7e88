WITH centred AS (
    SELECT *, median(production_kbd::DECIMAL(14, 5)) OVER same_year AS median_kbd
    FROM production_by_field
    WHERE production_kbd IS NOT NULL
    WINDOW same_year AS (PARTITION BY territory, field_name, year(production_month))
    QUALIFY count(*) OVER same_year >= 8
)
SELECT territory, field_name, production_month, production_kbd, median_kbd,
       (median(abs(production_kbd - median_kbd)) OVER that_year)::DECIMAL(14, 5) AS mad_kbd,
       CASE WHEN production_kbd > median_kbd THEN 'spike' ELSE 'drop' END AS direction,
       shut_in_reason IS NOT NULL AS has_reason
FROM centred
WINDOW that_year AS (PARTITION BY territory, field_name, year(production_month))
QUALIFY mad_kbd > 0 AND abs(production_kbd - median_kbd) > 5 * mad_kbd
