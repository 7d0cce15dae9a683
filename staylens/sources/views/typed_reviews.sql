SELECT
    listing_id, review_id, reviewer_id, coalesce(reviewer_name, '') AS reviewer_name,
    if(date SIMILAR TO '\d{4}-\d\d-\d\d' AND date > '0001', TRY_CAST(date AS DATE), NULL) AS date
FROM reviews
