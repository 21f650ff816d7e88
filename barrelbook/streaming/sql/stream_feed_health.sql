-- uses: screened_fields
SELECT territory, date_trunc('week', received_at)::DATE AS week_start, count(*) AS line_count,
       count(reject_reason) AS rejected_count,
       count(*) FILTER (reject_reason IS NULL AND date_diff('month', production_month, received_at::DATE) > 12)
           AS restated_count,
       max(production_month) FILTER (reject_reason IS NULL) AS newest_month
FROM screened_fields
WHERE origin = 'field line'
GROUP BY ALL
