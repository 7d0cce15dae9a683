SELECT id AS listing_id, unnest(amenities) AS amenity FROM first_rows
