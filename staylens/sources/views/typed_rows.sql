-- Every listings row with its values read.
WITH numbers AS (
    SELECT
        * EXCLUDE (price, reviews_per_month, latitude, longitude, host_listings_count,
                   accommodates, beds, square_feet, minimum_nights),
        regexp_extract(regexp_replace(price, '[$,]', '', 'g'), '^ *(-?\d+(\.\d+)?) *$', 1) AS price,
        regexp_extract(COLUMNS('^(reviews_per_month|latitude|longitude)$'),
                       '^ *(-?\d+(\.\d+)?) *$', 1) AS '\1',
        TRY_CAST(regexp_extract(
            COLUMNS('^(host_listings_count|accommodates|beds|square_feet|minimum_nights)$'),
            '^ *(-?\d+)(\.0+)? *$', 1) AS INTEGER) AS '\1'
    FROM listings
)
SELECT
    row_pos, id, host_id, host_listings_count, accommodates, beds, square_feet, minimum_nights,
    coalesce(name, '') AS name,
    coalesce(host_name, '') AS host_name,
    coalesce(room_type, '') AS room_type,
    trim(coalesce(city, ''), ' ') AS city,
    TRY_CAST(price AS DECIMAL(12, 2)) AS price,
    TRY_CAST(reviews_per_month AS DECIMAL(8, 2)) AS reviews_per_month,
    if(abs(TRY_CAST(n.latitude AS DOUBLE)) <= 90, TRY_CAST(n.latitude AS DOUBLE), NULL) AS latitude,
    if(abs(TRY_CAST(n.longitude AS DOUBLE)) <= 180, TRY_CAST(n.longitude AS DOUBLE), NULL)
        AS longitude,
    TRY_CAST(n.latitude AS DECIMAL(28, 20)) AS exact_latitude,
    TRY_CAST(n.longitude AS DECIMAL(28, 20)) AS exact_longitude,
    list_sort(list_distinct([
        nullif(trim(regexp_replace(piece, '[[:punct:]]', '', 'g'), ' '), '')
        FOR piece IN string_split(lower(coalesce(amenities, '')), ',')
    ])) AS amenities
FROM numbers n
