SELECT
    count(*) AS tested,
    count(DISTINCT id) FILTER (assigned_neighbourhood IS NOT NULL) AS assigned,
    count(*) FILTER (label = assigned_neighbourhood) AS "matched",
    100 * "matched" // nullif(tested, 0) AS match_percent,
    count(*) FILTER (label = '' AND assigned_neighbourhood <> '') AS newly_labelled
FROM labelled_outcomes
