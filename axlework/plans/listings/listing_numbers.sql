SELECT listing_id, priced, feature, value
FROM (
    SELECT
        listing_id,
        selling_price IS NOT NULL AS priced,
        year::DOUBLE AS year,
        km_driven::DOUBLE AS km_driven,
        selling_price::DOUBLE AS selling_price,
        mileage_kmpl,
        engine_cc,
        max_power_bhp,
        torque_nm,
        seats
    FROM ${listing_features}
)
UNPIVOT INCLUDE NULLS (
    value
    FOR feature IN (year, selling_price, km_driven, mileage_kmpl, engine_cc, max_power_bhp, torque_nm, seats)
)
