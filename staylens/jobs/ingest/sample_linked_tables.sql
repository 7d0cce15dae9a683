SELECT
    listing_id,
    count(*) FILTER (origin = 'listings') AS listing_rows,
    count(*) FILTER (origin = 'reviews') AS review_rows,
    count(*) FILTER (origin = 'calendar') AS calendar_rows,
    count(*) FILTER (origin = 'labels') AS label_rows
FROM (
    SELECT id AS listing_id, 'listings' AS origin FROM listings
    UNION ALL SELECT listing_id, 'reviews' FROM reviews
    UNION ALL SELECT listing_id, 'calendar' FROM calendar
    UNION ALL SELECT id, 'labels' FROM neighborhood_test
)
WHERE ('0x' || md5('7:' || listing_id)[:8])::BIGINT < 0.1 * 2 ** 32
GROUP BY listing_id
