WITH stays AS (
    SELECT DISTINCT reviewer_id, listing_id FROM reviews
    WHERE listing_id IN (SELECT id FROM listings)
)
SELECT
    a.listing_id,
    row_number() OVER (PARTITION BY a.listing_id ORDER BY count(*) DESC, b.listing_id)::INTEGER
        AS rank,
    b.listing_id AS other_id,
    count(*) AS shared_guests
FROM stays a JOIN stays b ON a.reviewer_id = b.reviewer_id AND a.listing_id <> b.listing_id
GROUP BY a.listing_id, b.listing_id
QUALIFY rank <= 3
