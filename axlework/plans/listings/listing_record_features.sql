WITH members AS (
    SELECT
        *,
        try_cast(
            regexp_extract(text, '[-+]?[0-9]*\.?[0-9]+') AS DOUBLE
        ) * if(member = 'torque' AND text ILIKE '%kgm%', 9.80665, 1) AS in_text
    FROM ${request_members}
    WHERE kind = 'listing_record'
)
SELECT
    request_id,
    readable,
    2020 - max(decimal_value) FILTER (member = 'year') AS vehicle_age,
    max(decimal_value) FILTER (member = 'km_driven') AS km_driven,
    max(coalesce(number, in_text)) FILTER (member = 'mileage') AS mileage_kmpl,
    max(coalesce(number, in_text)) FILTER (member = 'engine') AS engine_cc,
    max(coalesce(number, in_text)) FILTER (member = 'max_power') AS max_power_bhp,
    max(coalesce(number, in_text)) FILTER (member = 'torque') AS torque_nm,
    max(decimal_value) FILTER (member = 'seats') AS seats,
    CASE WHEN vehicle_age IS NOT NULL THEN km_driven / greatest(vehicle_age, 1) END AS km_per_year,
    max(text) FILTER (member = 'fuel') AS fuel,
    max(text) FILTER (member = 'seller_type') AS seller_type,
    max(text) FILTER (member = 'transmission') AS transmission,
    max(text) FILTER (member = 'owner') AS owner,
    nullif(regexp_extract(max(text) FILTER (member = 'name'), '[^\t-\r\x85\pZ]+'), '') AS brand
FROM members
GROUP BY request_id, readable
