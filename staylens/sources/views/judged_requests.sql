SELECT r.*, CASE
    WHEN (max_price_increase_pct IS NOT NULL AND isfinite(max_distance_km)
          AND max_distance_km >= 0 AND n >= 1) IS NOT TRUE THEN 'bad_parameters'
    WHEN l.id IS NULL THEN 'unknown_listing'
    WHEN l.price IS NULL THEN 'no_price'
    WHEN NOT l.has_position THEN 'no_position'
    ELSE 'valid' END AS status
FROM (SELECT DISTINCT * FROM requests) r LEFT JOIN first_rows l ON l.id = r.listing_id
