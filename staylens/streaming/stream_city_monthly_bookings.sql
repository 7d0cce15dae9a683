SELECT
    city, date_trunc('month', date)::DATE AS month_start,
    count(*) AS bookings, sum(price)::DOUBLE AS amount_spent
FROM (SELECT DISTINCT listing_id, review_id, reviewer_id, date FROM typed_reviews)
JOIN first_rows ON id = listing_id
WHERE date IS NOT NULL
GROUP BY ALL
