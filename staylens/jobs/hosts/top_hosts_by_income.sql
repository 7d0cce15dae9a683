SELECT city, host_id, host_name, income
FROM host_earnings
QUALIFY dense_rank() OVER (PARTITION BY city ORDER BY income DESC) <= 3
