SELECT
    label, assigned_neighbourhood, count(*) AS test_rows,
    count(*) / sum(count(*)) OVER (PARTITION BY label) AS share_of_label
FROM labelled_outcomes
GROUP BY label, assigned_neighbourhood
