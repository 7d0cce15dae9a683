-- Every data line, with each field as text, as a number, as a whole number and as a day.
SELECT
    file_name, names, fields,
    [regexp_extract(f, '^ *(-?\d+(\.\d+)?) *$', 1) FOR f IN fields] AS numbers,
    [TRY_CAST(regexp_extract(f, '^ *(-?\d+)(\.0+)? *$', 1) AS BIGINT) FOR f IN fields] AS wholes,
    [if(f SIMILAR TO '\d{4}-\d\d-\d\d' AND f > '0001', TRY_CAST(f AS DATE), NULL) FOR f IN fields]
        AS dates,
    TRY_CAST(regexp_extract(regexp_replace(fields[list_position(names, 'price')], '[$,]', '', 'g'),
                            '^ *(-?\d+(\.\d+)?) *$', 1) AS DECIMAL(12, 2)) AS price,
    trim(coalesce(fields[list_position(names, 'city')], ''), ' ') AS city
FROM headed_lines
WHERE line_text NOT IN ('', header) AND len(fields) = len(names)
