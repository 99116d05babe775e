WITH gapless AS (
    SELECT
        listing_id,
        priced AS fitted,
        feature,
        coalesce(value, median(value) FILTER (priced) OVER (PARTITION BY feature)) AS filled
    FROM ${listing_numbers}
),
clipped AS (
    SELECT
        *,
        quantile_cont(filled, 0.25) FILTER (fitted) OVER whole AS q1,
        quantile_cont(filled, 0.75) FILTER (fitted) OVER whole AS q3,
        least(greatest(filled, q1 - 1.5 * (q3 - q1)), q3 + 1.5 * (q3 - q1)) AS v
    FROM gapless
    WINDOW whole AS (PARTITION BY feature)
),
scaled AS (
    SELECT
        listing_id,
        fitted,
        feature,
        (v - avg(v) FILTER (fitted) OVER whole) / coalesce(
            nullif(stddev_pop(v) FILTER (fitted) OVER whole, 0), 1
        ) AS value
    FROM clipped
    WINDOW whole AS (PARTITION BY feature)
)
SELECT *
FROM scaled
PIVOT (
    first(value)
    FOR feature IN ('year', 'km_driven', 'mileage_kmpl', 'engine_cc', 'max_power_bhp', 'torque_nm', 'seats')
)
