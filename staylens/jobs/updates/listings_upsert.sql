SELECT * REPLACE (price::DOUBLE AS price) FROM merged_listings
