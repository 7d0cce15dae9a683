WITH RECURSIVE near AS MATERIALIZED (
    SELECT id, other_id FROM listing_pairs WHERE distance <= 0.25
), core AS (
    SELECT id FROM near GROUP BY id HAVING count(*) + 1 >= 10
), reach AS (
    SELECT id, id AS origin FROM core
    UNION
    SELECT other_id, origin FROM reach JOIN core USING (id) JOIN near USING (id)
)
SELECT id AS listing_id, id IN (SELECT id FROM core) AS is_core, min(origin) AS hotspot_id
FROM first_rows LEFT JOIN reach USING (id)
WHERE has_position
GROUP BY id
