SELECT ((200 * ids + hosts) // nullif(2 * hosts, 0)) / 100 AS listings_per_host
FROM (SELECT count(id) AS ids, count(DISTINCT host_id) AS hosts FROM listings)
