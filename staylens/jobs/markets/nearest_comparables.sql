SELECT
    id AS listing_id,
    l.price::DOUBLE AS price,
    count(other_id)::INTEGER AS comparables,
    avg(other_price) AS comparable_price,
    max(distance) AS farthest_km
FROM first_rows l
LEFT JOIN (
    SELECT id, other_id, other_price, distance
    FROM listing_pairs
    WHERE same_room_type AND other_price > 0
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY distance, other_id) <= 5
) USING (id)
WHERE has_position AND l.price > 0
GROUP BY id, l.price
