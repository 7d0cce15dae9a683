-- The last readable sighting of every listing and day.
SELECT listing_id, TRY_CAST(u.date AS DATE) AS date, u.available = 't' AS available
FROM calendar_updates u
WHERE listing_id IS NOT NULL AND u.available IN ('t', 'f')
    AND u.date SIMILAR TO '\d{4}-\d\d-\d\d' AND TRY_CAST(u.date AS DATE) >= DATE '0001-01-01'
QUALIFY row_number() OVER (
    PARTITION BY listing_id, u.date ORDER BY scraped_at DESC, update_id DESC) = 1
