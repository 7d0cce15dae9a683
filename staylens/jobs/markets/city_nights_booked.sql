-- 12 / 0.7 * 3 is 360 / 7.
SELECT city, sign(rate_sum) * ((720 * abs(rate_sum) + 7) // 14) / 100 AS nights_booked_per_year
FROM city_totals
