-- (2a + b) // 2b is a / b rounded half-up, in whole numbers.
SELECT
    city,
    sign(price_sum) * ((2 * abs(price_sum) + prices) // (2 * prices)) / 100 AS avg_booking_price
FROM city_totals
