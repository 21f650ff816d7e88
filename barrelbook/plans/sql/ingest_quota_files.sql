-- uses: cleaned_quotas
SELECT id AS file_id, record_no, territory, quota_month, quota_kbd, actual_kbd
FROM cleaned_quotas
WHERE origin = 'quota file'
