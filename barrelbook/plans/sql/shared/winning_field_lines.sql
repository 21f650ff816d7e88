-- uses: accepted_fields
SELECT * FROM accepted_fields WHERE origin = 'field line'
QUALIFY id = max(id) OVER (PARTITION BY territory, production_month, field_name)
