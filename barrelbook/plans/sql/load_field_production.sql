-- uses: loaded_fields
SELECT * EXCLUDE (line_id) FROM loaded_fields
