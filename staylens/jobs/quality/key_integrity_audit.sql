WITH all_rows AS (
    SELECT 'listings' AS origin, id, id::VARCHAR AS key FROM listings
    UNION ALL SELECT 'reviews', listing_id, review_id::VARCHAR FROM reviews
    UNION ALL SELECT 'calendar', listing_id, listing_id || ' ' || date FROM typed_calendar
    UNION ALL SELECT 'neighborhood_test', id, id::VARCHAR FROM neighborhood_test
)
SELECT
    table_name,
    count(origin) AS total_rows,
    count(origin) - count(id) AS null_id_rows,
    count(id) - count(known) AS orphan_rows,
    count(key) - count(DISTINCT key) AS surplus_rows
FROM (VALUES ('listings'), ('reviews'), ('calendar'), ('neighborhood_test')) AS t (table_name)
LEFT JOIN all_rows ON origin = table_name
LEFT JOIN (SELECT DISTINCT id AS known FROM listings) ON known = id
GROUP BY table_name
