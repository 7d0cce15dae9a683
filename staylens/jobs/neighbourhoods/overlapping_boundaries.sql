WITH named AS (
    SELECT id, feature_pos, coalesce(neighbourhood, '') AS name
    FROM containments JOIN boundaries USING (feature_pos)
)
SELECT
    a.feature_pos AS first_pos, b.feature_pos AS second_pos,
    a.name AS first_name, b.name AS second_name, count(*) AS shared_listings
FROM named a JOIN named b ON a.id = b.id AND a.feature_pos < b.feature_pos
GROUP BY ALL
