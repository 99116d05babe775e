SELECT
    model,
    row_number() OVER (PARTITION BY model ORDER BY abs(actual - score) DESC, item_id)::INT AS rank,
    item_id,
    nullif(regexp_extract(name, '[^\t-\r\x85\pZ]+'), '') AS brand,
    2020 - year AS vehicle_age,
    km_driven,
    fuel,
    transmission,
    actual,
    score AS predicted,
    abs(actual - score) AS abs_error
FROM ${price_predictions}
LEFT JOIN car_listings ON listing_id = item_id
QUALIFY rank <= 8
