SELECT *
FROM (
    SELECT listing_id, feature, value
    FROM ${cleaned_listing_numbers}
)
PIVOT (
    first(value)
    FOR feature IN (
        'year',
        'selling_price',
        'km_driven',
        'mileage_kmpl',
        'engine_cc',
        'max_power_bhp',
        'torque_nm',
        'seats'
    )
)
JOIN (
    SELECT *
    FROM (
        SELECT listing_id, feature, value
        FROM ${cleaned_listing_categories}
    )
    PIVOT (first(value) FOR feature IN ('fuel', 'seller_type', 'transmission', 'owner', 'brand'))
) USING (listing_id)
