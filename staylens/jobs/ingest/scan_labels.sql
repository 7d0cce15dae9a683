SELECT
    wholes[list_position(names, 'id')] AS id,
    coalesce(fields[list_position(names, 'neighbourhood')], '') AS neighbourhood
FROM data_records
WHERE starts_with(file_name, 'labels_')
