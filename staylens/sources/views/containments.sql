-- Every listing with every feature that contains it.
SELECT DISTINCT id, feature_pos
FROM (
    SELECT id, feature_pos, polygon_pos, ring_pos
    FROM first_rows JOIN ring_edges ON least(x1, x2) <= longitude AND longitude < greatest(x1, x2)
    GROUP BY ALL
    HAVING count(*) FILTER (latitude < y1 + (y2 - y1) * (longitude - x1) / (x2 - x1)) % 2 = 1
)
GROUP BY id, feature_pos, polygon_pos
HAVING max(ring_pos) = 0
