SELECT neighbourhood, string_agg(DISTINCT amenity, ',' ORDER BY amenity) AS amenities
FROM (SELECT neighbourhood, unnest(amenities) AS amenity FROM assigned_listings)
GROUP BY neighbourhood
