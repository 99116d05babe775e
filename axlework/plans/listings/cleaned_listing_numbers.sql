WITH gapless AS (
    SELECT
        listing_id,
        feature,
        value AS given,
        if(
            feature = 'selling_price', value, coalesce(value, median(value) OVER (PARTITION BY feature))
        ) AS filled,
        feature IN ('km_driven', 'selling_price', 'mileage_kmpl', 'max_power_bhp') AS skewed
    FROM ${listing_numbers}
),
quartiles AS (
    SELECT feature, quantile_cont(filled, 0.25) AS q1, quantile_cont(filled, 0.75) AS q3
    FROM gapless
    GROUP BY ALL
)
SELECT
    gapless.*,
    CASE
        WHEN skewed AND filled < q1 - 1.5 * (q3 - q1) THEN q1 - 1.5 * (q3 - q1)
        WHEN skewed AND filled > q3 + 1.5 * (q3 - q1) THEN q3 + 1.5 * (q3 - q1)
        ELSE filled
    END AS value
FROM gapless
JOIN quartiles USING (feature)
