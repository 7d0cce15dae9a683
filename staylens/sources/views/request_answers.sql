SELECT request_id, rank, listing_id, listing_name, number_of_common_amenities, distance, price
FROM (
    SELECT
        request_id, n, other_id AS listing_id, other_name AS listing_name, distance,
        other_price::DOUBLE AS price,
        len(list_intersect(amenities, other_amenities))::INTEGER AS number_of_common_amenities,
        row_number() OVER (
            PARTITION BY request_id ORDER BY number_of_common_amenities DESC, distance, other_id
        )::INTEGER AS rank
    FROM judged_requests r
    JOIN listing_pairs p ON p.id = r.listing_id
    LEFT JOIN (SELECT DISTINCT * FROM typed_calendar WHERE available) c
        ON c.listing_id = other_id AND c.date = r.date
    WHERE status = 'valid' AND same_room_type AND distance <= max_distance_km
        AND other_price * 100 <= p.price::DECIMAL(24, 2) * (100 + max_price_increase_pct)
        AND (r.date IS NULL OR c.available)
)
WHERE rank <= n
