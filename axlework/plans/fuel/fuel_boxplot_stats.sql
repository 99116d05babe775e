WITH groups AS (
    SELECT
        column_name AS factor,
        value AS level,
        target AS mpg,
        quantile_cont(target, 0.25) OVER box AS q1,
        quantile_cont(target, 0.5) OVER box AS median,
        quantile_cont(target, 0.75) OVER box AS q3,
        mpg BETWEEN q1 - 1.5 * (q3 - q1) - 1e-9 AND q3 + 1.5 * (q3 - q1) + 1e-9 AS inside
    FROM ${fuel_cells}
    WHERE column_name IN ('cylinders', 'origin') AND value IS NOT NULL
    WINDOW box AS (PARTITION BY column_name, value)
)
SELECT
    factor,
    level,
    count(*) AS n,
    q1,
    median,
    q3,
    least(min(mpg) FILTER (inside), q1) AS whisker_low,
    greatest(max(mpg) FILTER (inside), q3) AS whisker_high,
    count(*) FILTER (NOT inside) AS outliers
FROM groups
GROUP BY factor, level, q1, median, q3
