WITH taken AS (
    SELECT id, city, date
    FROM first_rows JOIN typed_calendar ON listing_id = id
    WHERE date IS NOT NULL
    GROUP BY ALL
    HAVING NOT bool_or(available)
), stretches AS (
    SELECT id, city, count(*)::INTEGER AS nights
    FROM (
        SELECT *, date - row_number() OVER (PARTITION BY id ORDER BY date)::INTEGER AS run
        FROM taken
    )
    GROUP BY id, city, run
)
SELECT city, nights, count(*) AS runs, count(DISTINCT id) AS listings FROM stretches GROUP BY ALL
