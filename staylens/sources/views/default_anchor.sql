SELECT * FROM first_rows WHERE price IS NOT NULL AND has_position ORDER BY id LIMIT 1
