WITH states AS (
    SELECT *, if(removed, 'gone', coalesce(price::VARCHAR, 'unpriced')) AS state
    FROM typed_sightings
    QUALIFY update_id = max(update_id) OVER (PARTITION BY listing_id, scraped_at)
), changes AS (
    SELECT * FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY listing_id ORDER BY scraped_at)
)
SELECT
    listing_id,
    scraped_at AS valid_from,
    lead(scraped_at) OVER (PARTITION BY listing_id ORDER BY scraped_at) AS valid_to,
    price::DOUBLE AS price
FROM changes
QUALIFY NOT removed
