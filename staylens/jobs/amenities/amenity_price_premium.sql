WITH priced AS (
    SELECT amenities, price / avg(price) OVER (PARTITION BY city, room_type) AS ratio
    FROM first_rows
    WHERE price > 0
)
SELECT
    amenity,
    count(*) AS listings,
    avg(ratio) AS mean_with,
    (SELECT avg(p.ratio) FROM priced p WHERE NOT list_contains(p.amenities, amenity))
        AS mean_without
FROM (SELECT unnest(amenities) AS amenity, ratio FROM priced)
GROUP BY amenity
