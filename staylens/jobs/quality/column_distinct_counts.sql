UNPIVOT (
    SELECT count(DISTINCT coalesce(COLUMNS(* EXCLUDE (row_pos))::VARCHAR, ''))
    FROM (
        SELECT * REPLACE (trim(city, ' ') AS city, regexp_replace(price, '[$,]', '', 'g') AS price)
        FROM listings
    )
) ON COLUMNS(*) INTO NAME column_name VALUE distinct_values
