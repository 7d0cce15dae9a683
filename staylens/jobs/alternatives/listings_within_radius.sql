SELECT
    request_id, count(distance) AS neighbours, min(distance) AS nearest_km, avg(distance) AS mean_km
FROM judged_requests LEFT JOIN listing_pairs ON id = listing_id AND distance <= max_distance_km
WHERE status = 'valid'
GROUP BY request_id
