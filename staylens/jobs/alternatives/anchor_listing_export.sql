SELECT id, name, price::DOUBLE AS price, beds, square_feet, latitude, longitude
FROM typed_rows
WHERE id = (SELECT id FROM default_anchor)
