SELECT city, percentile, prices[(len(prices) * percentile + 99) // 100]::DOUBLE AS price
FROM (
    SELECT city, list(price ORDER BY price) AS prices, unnest([10, 25, 50, 75, 90]) AS percentile
    FROM first_rows JOIN calendar ON listing_id = id
    WHERE available = 'f' AND price > 0
    GROUP BY city
)
