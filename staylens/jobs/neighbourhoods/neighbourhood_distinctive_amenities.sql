WITH owned AS (
    SELECT feature_pos, size, total, unnest(amenities) AS amenity
    FROM (
        SELECT *, count(*) OVER (PARTITION BY feature_pos) AS size, count(*) OVER () AS total
        FROM assigned_listings
    )
), lifts AS (
    SELECT
        feature_pos, amenity, count(*) AS listings,
        count(*) * total / (size * sum(count(*)) OVER (PARTITION BY amenity)) AS lift
    FROM owned
    GROUP BY feature_pos, amenity, size, total
)
SELECT
    feature_pos,
    row_number() OVER (PARTITION BY feature_pos ORDER BY lift DESC, amenity)::INTEGER AS rank,
    amenity, listings, lift
FROM lifts
WHERE listings >= 5
QUALIFY rank <= 3
