WITH dated AS (
    SELECT
        city, reviewer_id,
        date_trunc('month', date)::DATE AS month_start,
        month_start = min(month_start) OVER (PARTITION BY city, reviewer_id) AS in_first_month
    FROM first_rows JOIN typed_reviews ON listing_id = id
    WHERE date IS NOT NULL
), monthly AS (
    SELECT
        city, month_start, count(*) AS bookings,
        count(DISTINCT reviewer_id) FILTER (in_first_month) AS new_guests
    FROM dated
    GROUP BY ALL
)
SELECT
    m.*,
    sum(m.bookings) OVER (PARTITION BY m.city ORDER BY m.month_start)::BIGINT AS bookings_to_date,
    coalesce(y.bookings, 0) AS bookings_year_before
FROM monthly m
LEFT JOIN monthly y ON y.city = m.city AND y.month_start + INTERVAL 1 YEAR = m.month_start
