-- All ordered pairs of different located listings.
SELECT
    a.id, a.price, b.id AS other_id, b.name AS other_name, b.price AS other_price,
    a.room_type = b.room_type AS same_room_type,
    a.host_id = b.host_id AS same_host,
    a.amenities, b.amenities AS other_amenities,
    12742 * asin(least(1, sqrt(
        sin(radians(b.latitude - a.latitude) / 2) ** 2
        + cos(radians(a.latitude)) * cos(radians(b.latitude))
        * sin(radians(b.longitude - a.longitude) / 2) ** 2))) AS distance
FROM first_rows a JOIN first_rows b ON a.id <> b.id
WHERE a.has_position AND b.has_position
