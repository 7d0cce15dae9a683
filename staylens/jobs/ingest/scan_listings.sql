SELECT * REPLACE (
    if(abs(latitude) <= 90, latitude, NULL) AS latitude,
    if(abs(longitude) <= 180, longitude, NULL) AS longitude)
FROM (
    SELECT
        wholes[list_position(names, 'id')] AS id,
        coalesce(fields[list_position(names, 'name')], '') AS name,
        city,
        coalesce(fields[list_position(names, 'room_type')], '') AS room_type,
        price::DOUBLE AS price,
        TRY_CAST(numbers[list_position(names, 'reviews_per_month')] AS DECIMAL(8, 2))::DOUBLE
            AS reviews_per_month,
        wholes[list_position(names, 'host_id')] AS host_id,
        coalesce(fields[list_position(names, 'host_name')], '') AS host_name,
        TRY_CAST(wholes[list_position(names, 'host_listings_count')] AS INTEGER)
            AS host_listings_count,
        TRY_CAST(numbers[list_position(names, 'latitude')] AS DOUBLE) AS latitude,
        TRY_CAST(numbers[list_position(names, 'longitude')] AS DOUBLE) AS longitude,
        coalesce(fields[list_position(names, 'amenities')], '') AS amenities,
        TRY_CAST(wholes[list_position(names, 'beds')] AS INTEGER) AS beds,
        TRY_CAST(wholes[list_position(names, 'square_feet')] AS INTEGER) AS square_feet
    FROM data_records
    WHERE starts_with(file_name, 'listings_')
)
