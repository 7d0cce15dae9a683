SELECT city, host_id, host_name, sum(price)::DOUBLE AS income
FROM typed_rows JOIN calendar ON listing_id = id
WHERE available = 'f' AND price > 0
GROUP BY ALL
