-- uses: winning_quotas
SELECT territory, quota_month,
       CASE WHEN origin IS NULL THEN s.quota_kbd ELSE w.quota_kbd END AS quota_kbd,
       CASE WHEN origin IS NULL THEN s.actual_kbd ELSE w.actual_kbd END AS actual_kbd,
       CASE WHEN origin IS NULL THEN source ELSE 'OPEC' END AS source,
       CASE WHEN s.territory IS NULL THEN TIMESTAMP '2027-01-01' ELSE created_at END AS created_at
FROM production_quotas s FULL JOIN (FROM winning_quotas WHERE origin = 'quota line') w USING (territory, quota_month)
