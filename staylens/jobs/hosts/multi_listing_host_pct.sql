SELECT ((20000 * multi + hosts) // nullif(2 * hosts, 0)) / 100 AS percentage
FROM (
    SELECT
        count(DISTINCT host_id) FILTER (host_listings_count > 1) AS multi,
        count(DISTINCT host_id) AS hosts
    FROM typed_rows
)
