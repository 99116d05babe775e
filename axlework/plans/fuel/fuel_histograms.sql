WITH cells AS (SELECT * FROM ${fuel_cells} WHERE value IS NOT NULL),
ranges AS (
    SELECT
        column_name,
        if(min(value) = max(value), 0.5, 0) AS pad,
        min(value) - pad AS lo,
        max(value) + pad AS hi
    FROM cells
    GROUP BY column_name
)
SELECT
    column_name,
    bin::INT AS bin,
    lo + bin * (hi - lo) / 20 AS low,
    lo + (bin + 1) * (hi - lo) / 20 AS high,
    count(*) FILTER (least(floor(20 * (value - lo) / (hi - lo)), 19) = bin) AS n
FROM cells
JOIN ranges USING (column_name), range(20) AS bins(bin)
GROUP BY ALL
