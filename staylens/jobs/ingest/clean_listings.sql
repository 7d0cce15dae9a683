SELECT
    row_pos, id, name, city, room_type, price::DOUBLE AS price,
    reviews_per_month::DOUBLE AS reviews_per_month, host_id, host_name, host_listings_count,
    latitude, longitude, coalesce(array_to_string(amenities, ','), '') AS amenities,
    beds, square_feet
FROM typed_rows
