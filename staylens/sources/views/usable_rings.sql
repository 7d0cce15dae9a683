-- The closed rings of the usable geometries.
WITH parsed AS (
    SELECT feature_pos, if(json_valid(geometry_json), geometry_json, NULL)::JSON AS doc
    FROM boundaries
), nested AS (
    SELECT feature_pos, CASE doc ->> 'type'
        WHEN 'Polygon' THEN [TRY_CAST(doc -> 'coordinates' AS DOUBLE[][][])]
        WHEN 'MultiPolygon' THEN TRY_CAST(doc -> 'coordinates' AS DOUBLE[][][][]) END AS parts
    FROM parsed
    WHERE NOT contains((doc -> 'coordinates')::VARCHAR, '"')
), by_polygon AS (
    SELECT feature_pos, generate_subscripts(parts, 1) - 1 AS polygon_pos, unnest(parts) AS part
    FROM nested
    WHERE NOT regexp_matches(parts::VARCHAR, '\[\]|NULL')
        AND list_min([len(r) FOR r IN flatten(parts)]) >= 3
        AND list_min([len(v) FOR v IN flatten(flatten(parts))]) >= 2
), by_ring AS (
    SELECT feature_pos, polygon_pos, generate_subscripts(part, 1) - 1 AS ring_pos, unnest(part) AS r
    FROM by_polygon
)
SELECT feature_pos, polygon_pos, ring_pos, if(r[1][:2] = r[-1][:2], r, r || [r[1]]) AS points
FROM by_ring
