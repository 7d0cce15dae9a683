SELECT id, coalesce(t.neighbourhood, '') AS label, a.neighbourhood AS assigned_neighbourhood
FROM neighborhood_test t JOIN first_rows USING (id) LEFT JOIN assigned_listings a USING (id)
