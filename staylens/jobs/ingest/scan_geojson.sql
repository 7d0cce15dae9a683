SELECT
    feature_pos, polygon_pos::INTEGER AS polygon_pos, ring_pos::INTEGER AS ring_pos,
    coalesce(neighbourhood, '') AS neighbourhood,
    coalesce(neighbourhood_group, '') AS neighbourhood_group,
    (count(*) + 1)::INTEGER AS vertices,
    min(x1) AS min_lon, min(y1) AS min_lat, max(x1) AS max_lon, max(y1) AS max_lat
FROM ring_edges JOIN boundaries USING (feature_pos)
GROUP BY ALL
