SELECT
    city,
    coalesce(sum(reviews_per_month), 0) * 12 / 0.7 * 3 AS nights_from_rate,
    coalesce(sum(recent), 0) / 0.7 * 3 AS nights_from_reviews,
    coalesce(sum(yearly), 0) AS nights_from_calendar
FROM first_rows
LEFT JOIN (
    SELECT listing_id AS id, count(*) AS recent
    FROM typed_reviews
    WHERE date > (SELECT max(date) FROM typed_reviews) - 365
    GROUP BY listing_id
) USING (id)
LEFT JOIN (
    SELECT listing_id AS id, 365 * count(*) FILTER (NOT available) / count(DISTINCT date) AS yearly
    FROM typed_calendar
    WHERE date IS NOT NULL AND available IS NOT NULL
    GROUP BY listing_id
) USING (id)
GROUP BY city
