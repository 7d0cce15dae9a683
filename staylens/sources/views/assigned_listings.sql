SELECT l.*, feature_pos, coalesce(b.neighbourhood, '') AS neighbourhood
FROM first_rows l
JOIN (SELECT id, min(feature_pos) AS feature_pos FROM containments GROUP BY id) USING (id)
JOIN boundaries b USING (feature_pos)
