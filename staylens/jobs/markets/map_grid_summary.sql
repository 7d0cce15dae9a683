SELECT
    cells_per_degree,
    floor(exact_latitude * cells_per_degree)::INTEGER AS cell_lat,
    floor(exact_longitude * cells_per_degree)::INTEGER AS cell_lon,
    count(*) AS listings,
    ((2 * sum(cents) + count(cents)) // (2 * count(cents))) / 100 AS avg_price,
    avg(latitude) AS latitude,
    avg(longitude) AS longitude
FROM (
    SELECT
        *, if(price > 0, 100 * price, NULL)::BIGINT AS cents,
        unnest([1, 10, 100]) AS cells_per_degree
    FROM first_rows
    WHERE has_position
)
GROUP BY ALL
