WITH steps AS (
    SELECT id, city, lead(id) OVER (PARTITION BY reviewer_id ORDER BY min(date), id) AS other_id
    FROM typed_reviews JOIN first_rows ON id = listing_id
    WHERE reviewer_id IS NOT NULL AND date IS NOT NULL
    GROUP BY reviewer_id, id, city
), candidates AS (
    SELECT
        id, other_id,
        row_number() OVER (
            PARTITION BY id
            ORDER BY len(list_intersect(amenities, other_amenities)) DESC, distance, other_id
        ) AS by_amenities,
        row_number() OVER (PARTITION BY id ORDER BY distance, other_id) AS by_distance
    FROM listing_pairs
    WHERE same_room_type AND distance <= 2 AND other_price * 100 <= price * 110
)
SELECT
    city,
    count(*) AS moves,
    count(*) FILTER (by_amenities <= 20) AS hits,
    count(*) FILTER (by_distance <= 20) AS nearest_hits
FROM steps JOIN candidates USING (id, other_id)
GROUP BY city
