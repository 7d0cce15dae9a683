SELECT city, room_type, avg(price) AS avg_booking_price_room_type FROM typed_rows GROUP BY ALL
