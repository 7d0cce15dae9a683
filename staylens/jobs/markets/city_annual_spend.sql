SELECT
    city,
    sign(rate_sum * price_sum)
        * ((720 * abs(rate_sum * price_sum) + 700 * prices) // (1400 * prices)) / 100
        AS accommodation_per_year
FROM city_totals
