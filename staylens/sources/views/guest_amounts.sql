SELECT reviewer_id, reviewer_name, sum(price)::DOUBLE AS amount_spent
FROM typed_rows JOIN typed_reviews ON listing_id = id
GROUP BY ALL
