SELECT
    feature_pos,
    coalesce(b.neighbourhood, '') AS neighbourhood,
    count(id) AS listings,
    count(DISTINCT host_id) AS hosts,
    ((2 * sum(cents) + count(cents)) // (2 * count(cents))) / 100 AS avg_price,
    sign(sum(rate)) * ((720 * abs(sum(rate)) + 7) // 14) / 100 AS nights_booked_per_year
FROM boundaries b
LEFT JOIN (
    SELECT
        *, if(price > 0, 100 * price, NULL)::BIGINT AS cents,
        (100 * reviews_per_month)::BIGINT AS rate
    FROM assigned_listings
) USING (feature_pos)
GROUP BY feature_pos, b.neighbourhood
