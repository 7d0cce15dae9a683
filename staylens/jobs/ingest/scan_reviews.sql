SELECT
    wholes[list_position(names, 'listing_id')] AS listing_id,
    wholes[list_position(names, 'review_id')] AS review_id,
    dates[list_position(names, 'date')] AS date,
    wholes[list_position(names, 'reviewer_id')] AS reviewer_id,
    coalesce(fields[list_position(names, 'reviewer_name')], '') AS reviewer_name,
    coalesce(fields[list_position(names, 'comments')], '') AS comments
FROM data_records
WHERE starts_with(file_name, 'reviews_')
