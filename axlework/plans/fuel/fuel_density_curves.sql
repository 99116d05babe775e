WITH cells AS (SELECT * FROM ${fuel_cells} WHERE value IS NOT NULL),
ranges AS (
    SELECT
        column_name,
        stddev_samp(value) * pow(count(*), -0.2) AS bandwidth,
        min(value) - 3 * bandwidth AS lo,
        max(value) + 3 * bandwidth AS hi
    FROM cells
    GROUP BY column_name
    HAVING min(value) < max(value)
),
grid AS (
    SELECT column_name, i::INT AS point_no, bandwidth, lo + i * (hi - lo) / 199 AS x
    FROM ranges, range(200) AS points(i)
)
SELECT
    column_name,
    point_no,
    bandwidth,
    x,
    avg(exp(-pow((x - value) / bandwidth, 2) / 2) / (bandwidth * sqrt(2 * pi()))) AS density
FROM grid
JOIN cells USING (column_name)
GROUP BY ALL
