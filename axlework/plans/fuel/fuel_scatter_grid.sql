WITH points AS (
    SELECT feature, origin, x, mpg AS y
    FROM ${fuel_file_ingest}
    UNPIVOT (x FOR feature IN (cylinders, displacement, horsepower, weight, acceleration, model_year))
),
placed AS (
    SELECT
        *,
        least(
            coalesce(floor(40 * (x - min(x) OVER plot) / nullif(max(x) OVER plot - min(x) OVER plot, 0)), 0),
            39
        )::INT AS x_cell,
        least(
            coalesce(floor(40 * (y - min(y) OVER plot) / nullif(max(y) OVER plot - min(y) OVER plot, 0)), 0),
            39
        )::INT AS y_cell
    FROM points
    WINDOW plot AS (PARTITION BY feature)
)
SELECT feature, origin, x_cell, y_cell, count(*) AS n, avg(x) AS mean_x, avg(y) AS mean_y
FROM placed
GROUP BY ALL
