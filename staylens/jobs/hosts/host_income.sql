SELECT city, host_id, host_name, income FROM host_earnings
