-- Sums in hundredths per city, from which exact means and estimates follow.
SELECT
    city,
    count(*) AS listing_rows,
    count(price) AS prices,
    (100 * sum(price))::HUGEINT AS price_sum,
    count(*) FILTER (price > 0) AS positive_prices,
    (100 * sum(price) FILTER (price > 0))::HUGEINT AS positive_price_sum,
    count(reviews_per_month) AS rates,
    (100 * sum(reviews_per_month))::HUGEINT AS rate_sum
FROM typed_rows
GROUP BY city
