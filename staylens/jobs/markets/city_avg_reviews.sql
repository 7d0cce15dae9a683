SELECT
    city,
    sign(rate_sum) * ((2 * abs(rate_sum) + rates) // (2 * rates)) / 100 AS avg_reviews_per_month
FROM city_totals
