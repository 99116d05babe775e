WITH cells AS ${fuel_cells}
SELECT
    a.column_name AS column_a,
    b.column_name AS column_b,
    count(a.value + b.value) AS n,
    nullif(corr(a.value, b.value), 'NaN') AS correlation
FROM cells a
JOIN cells b USING (line_id)
GROUP BY ALL
