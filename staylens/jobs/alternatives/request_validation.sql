SELECT request_id, listing_id, status FROM judged_requests
