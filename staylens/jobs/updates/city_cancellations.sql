WITH sighted AS (
    SELECT
        listing_id, TRY_CAST(date AS DATE) AS night, scraped_at,
        arg_max(available, update_id) = 'f' AS booked
    FROM calendar_updates
    WHERE available IN ('t', 'f') AND date SIMILAR TO '\d{4}-\d\d-\d\d'
        AND night >= DATE '0001-01-01'
    GROUP BY listing_id, night, scraped_at
), seen AS (
    SELECT * FROM sighted
    UNION ALL
    SELECT listing_id, date, NULL, NOT bool_or(available)
    FROM typed_calendar c SEMI JOIN sighted s ON c.listing_id = s.listing_id AND c.date = s.night
    WHERE available IS NOT NULL
    GROUP BY listing_id, date
), steps AS (
    SELECT
        *, lag(booked) OVER (PARTITION BY listing_id, night ORDER BY scraped_at NULLS FIRST) AS was
    FROM seen
)
SELECT
    city,
    count(*) FILTER (booked AND was IS NULL) AS nights_held,
    count(*) FILTER (booked AND NOT was) AS nights_booked,
    count(*) FILTER (was AND NOT booked) AS nights_cancelled,
    nights_cancelled / (nights_held + nights_booked) AS cancellation_rate,
    avg(night - scraped_at::DATE) FILTER (booked AND NOT was) AS mean_lead_days
FROM steps JOIN first_rows ON id = listing_id
GROUP BY city
HAVING bool_or(booked)
