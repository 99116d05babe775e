SELECT column_name, value
FROM (
    SELECT COLUMNS(* EXCLUDE (listing_id))::VARCHAR
    FROM car_listings
)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
