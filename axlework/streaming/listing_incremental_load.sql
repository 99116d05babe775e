SELECT
    listing_id,
    copies,
    brand,
    year,
    selling_price,
    km_driven,
    mileage_kmpl,
    engine_cc,
    max_power_bhp,
    torque_nm,
    km_per_year
FROM ${listing_features}
JOIN (SELECT listing_id, copies FROM ${distinct_listings}) USING (listing_id)
