SELECT city, reviewer_id, reviewer_name, bookings
FROM guest_counts
QUALIFY dense_rank() OVER (PARTITION BY city ORDER BY bookings DESC) <= 3
