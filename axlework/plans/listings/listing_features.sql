SELECT
    *,
    2020 - year AS vehicle_age,
    CASE WHEN year IS NOT NULL THEN km_driven / greatest(2020 - year, 1) END AS km_per_year
FROM (
    SELECT * EXCLUDE (copies) REPLACE (
        CASE WHEN km_driven >= 100 THEN km_driven END AS km_driven,
        nullif(mileage_kmpl, 0) AS mileage_kmpl,
        nullif(max_power_bhp, 0) AS max_power_bhp
    )
    FROM ${distinct_listings}
)
