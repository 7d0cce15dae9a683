SELECT b.id, b.name, b.price::DOUBLE AS price, b.beds, b.square_feet, b.latitude, b.longitude
FROM default_anchor a JOIN typed_rows b USING (room_type)
WHERE b.price <= trunc(a.price * 1.1) AND b.latitude + b.longitude IS NOT NULL
    AND 12742 * asin(least(1, sqrt(
        sin(radians(b.latitude - a.latitude) / 2) ** 2
        + cos(radians(a.latitude)) * cos(radians(b.latitude))
        * sin(radians(b.longitude - a.longitude) / 2) ** 2))) <= 2
