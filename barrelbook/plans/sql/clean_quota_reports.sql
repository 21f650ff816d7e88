-- uses: cleaned_quotas
SELECT id AS line_id, territory, quota_month, quota_kbd, actual_kbd FROM cleaned_quotas WHERE origin = 'quota line'
