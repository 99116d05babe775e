WITH cells AS (
    SELECT feature, value
    FROM ${cleaned_listing_numbers}
    WHERE skewed AND value IS NOT NULL
),
ranges AS (
    SELECT
        feature,
        stddev_samp(value) * count(*) ** -0.2 AS bandwidth,
        min(value) - 3 * bandwidth AS lo,
        max(value) + 3 * bandwidth AS hi
    FROM cells
    GROUP BY feature
    HAVING min(value) < max(value)
),
grid AS (
    SELECT feature, i::INT AS point_no, bandwidth, lo + i * (hi - lo) / 199 AS x
    FROM ranges, range(200) AS points(i)
)
SELECT
    feature,
    point_no,
    bandwidth,
    x,
    avg(exp(-pow((x - value) / bandwidth, 2) / 2) / (bandwidth * sqrt(2 * pi()))) AS density
FROM grid
JOIN cells USING (feature)
GROUP BY ALL
