-- uses: loaded_fields
SELECT * FROM loaded_fields
