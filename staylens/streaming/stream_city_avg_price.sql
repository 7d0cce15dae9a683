SELECT city, room_type, count(*) AS listings, avg(price) AS avg_price
FROM merged_listings
GROUP BY ALL
