SELECT city, reviewer_id, reviewer_name, bookings FROM guest_counts
