SELECT id AS listings_id, neighbourhood AS assigned_neighbourhood FROM assigned_listings
