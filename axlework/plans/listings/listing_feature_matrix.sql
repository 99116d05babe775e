WITH cells AS ${cleaned_listing_categories},
hot AS (
    SELECT
        listing_id,
        list('cat__' || feature || '_' || value ORDER BY position) AS hot_names,
        list(position ORDER BY position) AS hot_positions,
        max(max(position)) OVER () + 1 AS width
    FROM (
        SELECT *, (dense_rank() OVER (ORDER BY feature_no, value) + 6)::INT AS position
        FROM cells
        WHERE value IS NOT NULL
    )
    GROUP BY listing_id
)
SELECT *
FROM (
    SELECT
        listing_id,
        if(feature = 'selling_price', feature, 'num__' || feature) AS name,
        if(feature = 'selling_price', raw, robust) AS value
    FROM ${rescaled_listing_numbers}
)
PIVOT (
    first(value)
    FOR name IN (
        'selling_price',
        'num__year',
        'num__km_driven',
        'num__mileage_kmpl',
        'num__engine_cc',
        'num__max_power_bhp',
        'num__torque_nm',
        'num__seats'
    )
)
JOIN hot USING (listing_id)
