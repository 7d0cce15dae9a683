WITH RECURSIVE links AS MATERIALIZED (
    SELECT reviewer_id, host_id
    FROM first_rows JOIN reviews ON listing_id = id
    WHERE reviewer_id IS NOT NULL AND host_id IS NOT NULL
    GROUP BY ALL
    HAVING count(DISTINCT review_id) >= 2
), ties AS MATERIALIZED (
    SELECT DISTINCT a.host_id, b.host_id AS other_id FROM links a JOIN links b USING (reviewer_id)
), reach AS (
    SELECT host_id, host_id AS origin FROM links
    UNION
    SELECT other_id, origin FROM reach JOIN ties USING (host_id) WHERE origin < other_id
), members AS (
    SELECT host_id, min(origin) AS network_id FROM reach GROUP BY host_id
)
SELECT host_id, network_id, hosts, guests
FROM members
JOIN (
    SELECT network_id, count(DISTINCT host_id) AS hosts, count(DISTINCT reviewer_id) AS guests
    FROM members JOIN links USING (host_id)
    GROUP BY network_id
) USING (network_id)
