SELECT
    listing_id,
    if(date SIMILAR TO '\d{4}-\d\d-\d\d' AND date > '0001', TRY_CAST(date AS DATE), NULL) AS date,
    CASE available WHEN 't' THEN true WHEN 'f' THEN false END AS available
FROM calendar
