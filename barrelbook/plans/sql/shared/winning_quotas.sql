-- Among lines and among files, the last report of each month that fits the quota table.
-- uses: cleaned_quotas
SELECT origin, territory, quota_month, rounded_quota AS quota_kbd, rounded_actual AS actual_kbd
FROM cleaned_quotas
WHERE (quota_kbd IS NULL OR rounded_quota IS NOT NULL) AND (actual_kbd IS NULL OR rounded_actual IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY origin, territory, quota_month ORDER BY id DESC, record_no DESC) = 1
