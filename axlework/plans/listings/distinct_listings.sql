SELECT
    min(listing_id) AS listing_id,
    count(*) AS copies,
    year,
    selling_price,
    km_driven,
    fuel,
    seller_type,
    transmission,
    owner,
    nullif(regexp_extract(name, '[^\t-\r\x85\pZ]+'), '') AS brand,
    try_cast(regexp_extract(mileage, '[-+]?[0-9]*\.?[0-9]+') AS DOUBLE) AS mileage_kmpl,
    try_cast(regexp_extract(engine, '[-+]?[0-9]*\.?[0-9]+') AS DOUBLE) AS engine_cc,
    try_cast(regexp_extract(max_power, '[-+]?[0-9]*\.?[0-9]+') AS DOUBLE) AS max_power_bhp,
    try_cast(
        regexp_extract(torque, '[-+]?[0-9]*\.?[0-9]+') AS DOUBLE
    ) * if(torque ILIKE '%kgm%', 9.80665, 1) AS torque_nm,
    seats
FROM car_listings
GROUP BY ALL
