SELECT
    city,
    date_trunc('month', date)::DATE AS month_start,
    count(*) FILTER (NOT available) AS booked_nights,
    count(*) FILTER (available) AS free_nights,
    booked_nights / count(*) AS occupancy,
    coalesce(sum(price) FILTER (NOT available AND price > 0), 0)::DOUBLE AS income
FROM first_rows JOIN typed_calendar ON listing_id = id
WHERE date IS NOT NULL AND available IS NOT NULL
GROUP BY city, month_start
