WITH RECURSIVE links AS MATERIALIZED (
    SELECT id, other_id
    FROM listing_pairs
    WHERE same_host AND same_room_type AND distance <= 0.05 AND len(amenities) > 0
        AND 5 * len(list_intersect(amenities, other_amenities))
            >= 4 * len(list_distinct(amenities || other_amenities))
), reach AS (
    SELECT id, id AS origin FROM links
    UNION
    SELECT other_id, origin FROM reach JOIN links USING (id) WHERE origin < other_id
)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size
FROM (SELECT id AS listing_id, min(origin) AS group_id FROM reach GROUP BY id)
