WITH eligible AS (
    SELECT f.territory, production_month, field_name, production_kbd, nameplate_kbd, quota_kbd
    FROM production_by_field f JOIN production_quotas q ON q.territory = f.territory AND quota_month = production_month
    WHERE production_kbd > 0 AND nameplate_kbd > 0 AND quota_kbd > 0
), filled AS (
    -- A field is full if the quota covers what all fields would get at the point where it fills up.
    SELECT *, sum(nameplate_kbd) OVER tightest_first
              + nameplate_kbd / production_kbd
                * (sum(production_kbd) OVER whole - sum(production_kbd) OVER tightest_first)
              <= quota_kbd AS is_full
    FROM eligible
    WINDOW whole AS (PARTITION BY territory, production_month),
           tightest_first AS (PARTITION BY territory, production_month ORDER BY nameplate_kbd / production_kbd)
)
SELECT territory, production_month, field_name, production_kbd, nameplate_kbd,
       CASE WHEN is_full THEN nameplate_kbd::DOUBLE
            ELSE production_kbd::DOUBLE * (quota_kbd - sum(IF(is_full, nameplate_kbd, 0)) OVER same_month)
                 / sum(IF(is_full, 0, production_kbd)) OVER same_month END AS allocated_kbd
FROM filled
WINDOW same_month AS (PARTITION BY territory, production_month)
