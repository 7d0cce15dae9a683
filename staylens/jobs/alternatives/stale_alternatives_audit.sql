WITH judged AS (
    SELECT
        request_id,
        (
            SELECT arg_max({'removed': removed, 'price': u.price}, (scraped_at, update_id))
            FROM typed_sightings u
            WHERE u.listing_id = a.listing_id AND scraped_at <= requested_at
        ) AS offer,
        (
            SELECT arg_max(available, (scraped_at, update_id))
            FROM calendar_updates u
            WHERE u.listing_id = a.listing_id AND u.date = r.date::VARCHAR
                AND available IN ('t', 'f') AND scraped_at <= requested_at
        ) AS flag,
        price
    FROM request_answers a JOIN (SELECT DISTINCT * FROM requests) r USING (request_id)
)
SELECT
    request_id,
    count(*) AS answers,
    count(*) FILTER (outcome = 1) AS removed,
    count(*) FILTER (outcome = 2) AS booked,
    count(*) FILTER (outcome = 3) AS dearer,
    count(*) FILTER (outcome IS NULL) AS still_good
FROM (
    SELECT
        request_id,
        CASE WHEN offer.removed THEN 1 WHEN flag = 'f' THEN 2 WHEN offer.price > price THEN 3 END
            AS outcome
    FROM judged
)
GROUP BY request_id
