SELECT
    id AS anchor_id,
    row_number() OVER (
        PARTITION BY id
        ORDER BY len(list_intersect(amenities, other_amenities)) DESC, distance, other_id
    )::INTEGER AS rank,
    other_id AS listing_id,
    len(list_intersect(amenities, other_amenities))::INTEGER AS number_of_common_amenities,
    distance
FROM listing_pairs
WHERE same_room_type AND other_price <= price * 1.1 AND distance <= 2
QUALIFY rank <= 20
