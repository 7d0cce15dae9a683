WITH earners AS (
    SELECT city, host_id, sum(price) AS earned, sum(if(host_listings_count > 1, price, 0)) AS multi
    FROM first_rows JOIN calendar ON listing_id = id
    WHERE available = 'f' AND price > 0 AND host_id IS NOT NULL
    GROUP BY ALL
), spreads AS (
    SELECT city, sum(abs(a.earned - b.earned)) AS spread
    FROM earners a JOIN earners b USING (city)
    GROUP BY city
)
SELECT
    city,
    count(*) AS hosts,
    sum(earned)::DOUBLE AS income,
    sum(multi) / income AS multi_listing_share,
    spread / (2 * hosts * income) AS gini
FROM earners JOIN spreads USING (city)
GROUP BY city, spread
