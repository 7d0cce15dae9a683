SELECT
    feature_pos, neighbourhood, host_id, sum(price)::DOUBLE AS income,
    dense_rank() OVER (PARTITION BY feature_pos ORDER BY sum(price) DESC)::INTEGER AS rank
FROM assigned_listings JOIN calendar ON listing_id = id
WHERE available = 'f' AND price > 0 AND host_id IS NOT NULL
GROUP BY feature_pos, neighbourhood, host_id
QUALIFY rank <= 3
