-- The cleaned numbers, filled and clipped once more, under both scalers.
WITH gapless AS (
    SELECT
        listing_id,
        feature,
        skewed,
        value AS raw,
        coalesce(value, median(value) OVER (PARTITION BY feature)) AS filled
    FROM ${cleaned_listing_numbers}
),
clipped AS (
    SELECT
        *,
        quantile_cont(filled, 0.25) OVER whole AS q1,
        quantile_cont(filled, 0.75) OVER whole AS q3,
        least(greatest(filled, q1 - 1.5 * (q3 - q1)), q3 + 1.5 * (q3 - q1)) AS v
    FROM gapless
    WINDOW whole AS (PARTITION BY feature)
)
SELECT
    listing_id,
    feature,
    skewed,
    raw,
    (v - avg(v) OVER whole) / coalesce(nullif(stddev_pop(v) OVER whole, 0), 1) AS standard,
    (v - median(v) OVER whole) / coalesce(
        nullif(quantile_cont(v, 0.75) OVER whole - quantile_cont(v, 0.25) OVER whole, 0), 1
    ) AS robust
FROM clipped
WINDOW whole AS (PARTITION BY feature)
