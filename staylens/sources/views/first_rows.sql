-- The listings: the first row of every id.
SELECT *, latitude IS NOT NULL AND longitude IS NOT NULL AS has_position
FROM typed_rows
WHERE id IS NOT NULL
QUALIFY row_pos = min(row_pos) OVER (PARTITION BY id)
