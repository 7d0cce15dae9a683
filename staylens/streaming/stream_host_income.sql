SELECT city, host_id, count(*) AS booked_nights, sum(price)::DOUBLE AS income
FROM latest_days JOIN first_rows ON id = listing_id
WHERE NOT available AND host_id IS NOT NULL AND price > 0
GROUP BY ALL
