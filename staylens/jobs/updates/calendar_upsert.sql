SELECT
    listing_id,
    count(*) FILTER (NOT coalesce(u.available, c.available)) AS booked_days,
    count(*) FILTER (coalesce(u.available, c.available)) AS free_days,
    count(*) FILTER (c.available IS NULL) AS added_days,
    count(*) FILTER (c.available <> u.available) AS changed_days
FROM (
    SELECT listing_id, date, bool_or(available) AS available
    FROM typed_calendar
    WHERE listing_id IS NOT NULL AND date IS NOT NULL AND available IS NOT NULL
    GROUP BY ALL
) c
FULL JOIN latest_days u USING (listing_id, date)
GROUP BY ALL
