SELECT city, reviewer_id, count(DISTINCT review_id) AS bookings
FROM reviews JOIN first_rows ON id = listing_id
WHERE city <> '' AND reviewer_id IS NOT NULL AND review_id IS NOT NULL
GROUP BY city, reviewer_id
QUALIFY dense_rank() OVER (PARTITION BY city ORDER BY bookings DESC) <= 3
