SELECT feature_pos, polygon_pos, ring_pos, a[1] AS x1, a[2] AS y1, b[1] AS x2, b[2] AS y2
FROM (
    SELECT feature_pos, polygon_pos, ring_pos, unnest(points[:-2]) AS a, unnest(points[2:]) AS b
    FROM usable_rings
)
