WITH outside AS (
    SELECT id, latitude, longitude, 111.195 * cos(radians(latitude)) AS east_km
    FROM first_rows
    WHERE has_position AND id NOT IN (SELECT id FROM containments)
), offsets AS (
    SELECT
        id, feature_pos,
        (x1 - longitude) * east_km AS x, (y1 - latitude) * 111.195 AS y,
        (x2 - x1) * east_km AS dx, (y2 - y1) * 111.195 AS dy,
        if(dx = 0 AND dy = 0, 0, least(1, greatest(0, -(x * dx + y * dy) / (dx * dx + dy * dy))))
            AS t
    FROM outside JOIN ring_edges ON latitude BETWEEN least(y1, y2) - 1 AND greatest(y1, y2) + 1
), gaps AS (
    SELECT
        id, feature_pos, min(sqrt((x + t * dx) ** 2 + (y + t * dy) ** 2)) AS gap,
        min(gap) OVER (PARTITION BY id) AS least_gap
    FROM offsets
    GROUP BY id, feature_pos
), winners AS (
    SELECT id, feature_pos, coalesce(neighbourhood, '') AS neighbourhood, gap
    FROM gaps JOIN boundaries USING (feature_pos)
    WHERE least_gap <= 2 AND gap <= least_gap + 0.000001
    QUALIFY feature_pos = min(feature_pos) OVER (PARTITION BY id)
)
SELECT id AS listing_id, feature_pos, neighbourhood, gap AS gap_km
FROM outside LEFT JOIN winners USING (id)
