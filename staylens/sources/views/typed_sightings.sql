WITH numbers AS (
    SELECT
        * EXCLUDE (latitude, longitude),
        TRY_CAST(regexp_extract(COLUMNS('^(latitude|longitude)$'), '^ *(-?\d+(\.\d+)?) *$', 1)
                 AS DOUBLE) AS '\1'
    FROM listing_updates
)
SELECT DISTINCT
    update_id, scraped_at, listing_id, removed,
    trim(coalesce(city, ''), ' ') AS city,
    coalesce(room_type, '') AS room_type,
    TRY_CAST(regexp_extract(regexp_replace(price, '[$,]', '', 'g'), '^ *(-?\d+(\.\d+)?) *$', 1)
             AS DECIMAL(12, 2)) AS price,
    if(abs(latitude) <= 90, latitude, NULL) AS latitude,
    if(abs(longitude) <= 180, longitude, NULL) AS longitude
FROM numbers
WHERE listing_id IS NOT NULL
