SELECT
    other_id AS listing_id,
    other_name AS listing_name,
    len(list_intersect(amenities, other_amenities))::INTEGER AS number_of_common_amenities,
    distance,
    other_price::DOUBLE AS price
FROM listing_pairs p
WHERE id = (SELECT id FROM default_anchor)
    AND same_room_type AND other_price <= p.price * 1.1 AND distance <= 2
    AND other_id IN (SELECT listing_id FROM calendar WHERE date = '2016-12-15' AND available = 't')
ORDER BY number_of_common_amenities DESC, distance, other_id
LIMIT 20
