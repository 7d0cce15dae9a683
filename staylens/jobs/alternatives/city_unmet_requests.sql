SELECT
    city,
    count(*) AS requests,
    count(*) FILTER (found < n) AS partly_answered,
    count(*) FILTER (found IS NULL) AS unanswered
FROM judged_requests
JOIN first_rows ON id = listing_id
LEFT JOIN (SELECT request_id, count(*) AS found FROM request_answers GROUP BY ALL)
    USING (request_id)
WHERE status = 'valid'
GROUP BY city
