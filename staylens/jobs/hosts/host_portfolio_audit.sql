SELECT
    host_id,
    count(*) AS listings,
    count(DISTINCT city) FILTER (city <> '') AS cities,
    count(DISTINCT host_name) FILTER (host_name <> '') AS name_spellings,
    min(host_listings_count) AS declared_min,
    max(host_listings_count) AS declared_max,
    declared_min = count(*) AND declared_max = count(*) AS agrees
FROM first_rows
WHERE host_id IS NOT NULL
GROUP BY host_id
