-- The listings after all updates.
WITH latest AS (
    SELECT * FROM typed_sightings
    QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY scraped_at DESC, update_id DESC) = 1
)
SELECT
    u.listing_id AS id, l.host_id, u.city, u.room_type, u.price, u.latitude, u.longitude,
    u.scraped_at AS updated_at
FROM latest u LEFT JOIN first_rows l ON l.id = u.listing_id
WHERE NOT u.removed
UNION ALL
SELECT id, host_id, city, room_type, price, latitude, longitude, NULL
FROM first_rows
WHERE id NOT IN (SELECT listing_id FROM latest)
