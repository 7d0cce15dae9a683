SELECT city, reviewer_id, reviewer_name, count(*) AS bookings
FROM typed_rows JOIN typed_reviews ON listing_id = id
WHERE city <> ''
GROUP BY ALL
