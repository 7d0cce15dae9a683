SELECT
    id AS listing_id, city, room_type, price::DOUBLE AS price, q1::DOUBLE AS q1, q3::DOUBLE AS q3
FROM first_rows l
JOIN (
    SELECT
        city, room_type,
        list(price ORDER BY price)[(count(*) + 3) // 4] AS q1,
        list(price ORDER BY price)[(3 * count(*) + 3) // 4] AS q3
    FROM first_rows
    WHERE price IS NOT NULL
    GROUP BY city, room_type
) q USING (city, room_type)
WHERE l.price < q.q1 - 1.5 * (q.q3 - q.q1) OR l.price > q.q3 + 1.5 * (q.q3 - q.q1)
