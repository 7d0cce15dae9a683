SELECT count(DISTINCT city) AS number_of_distinct_cities FROM typed_rows
