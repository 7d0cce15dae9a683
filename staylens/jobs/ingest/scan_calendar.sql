SELECT
    wholes[list_position(names, 'listing_id')] AS listing_id,
    dates[list_position(names, 'date')] AS date,
    CASE fields[list_position(names, 'available')] WHEN 't' THEN true WHEN 'f' THEN false END
        AS available
FROM data_records
WHERE starts_with(file_name, 'calendar_')
