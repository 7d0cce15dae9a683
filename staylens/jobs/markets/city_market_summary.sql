SELECT
    city,
    listing_rows,
    ((2 * positive_price_sum + positive_prices) // (2 * positive_prices)) / 100 AS avg_price,
    sign(rate_sum) * ((2 * abs(rate_sum) + rates) // (2 * rates)) / 100 AS avg_reviews_per_month,
    sign(rate_sum) * ((720 * abs(rate_sum) + 7) // 14) / 100 AS nights_booked_per_year,
    sign(rate_sum) * (
        (720 * abs(rate_sum) * positive_price_sum + 700 * positive_prices)
        // (1400 * positive_prices)
    ) / 100 AS accommodation_per_year
FROM city_totals
WHERE city <> ''
