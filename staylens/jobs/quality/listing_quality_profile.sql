WITH names AS (
    SELECT unnest(list) AS column_name, generate_subscripts(list, 1) AS place
    FROM (SELECT ['price', 'reviews_per_month', 'latitude', 'longitude', 'host_listings_count',
                  'accommodates', 'beds', 'square_feet', 'minimum_nights'] AS list)
), cells AS (
    SELECT
        row_pos,
        unnest(range(1, 10)) AS place,
        unnest([r.price, r.reviews_per_month, r.latitude, r.longitude, r.host_listings_count,
                r.accommodates, r.beds, r.square_feet, r.minimum_nights]) AS raw,
        unnest([t.price, t.reviews_per_month, t.latitude, t.longitude, t.host_listings_count,
                t.accommodates, t.beds, t.square_feet, t.minimum_nights]) AS number
    FROM listings r JOIN typed_rows t USING (row_pos)
)
SELECT
    column_name,
    count(row_pos) FILTER (trim(coalesce(raw, ''), ' ') = '') AS blank_rows,
    count(number) AS readable_rows,
    count(row_pos) - blank_rows - readable_rows AS unreadable_rows,
    min(number) AS min_value,
    max(number) AS max_value
FROM names LEFT JOIN cells USING (place)
GROUP BY column_name
