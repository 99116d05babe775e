WITH predictions AS ${price_predictions},
points AS (
    SELECT model, 'fit' AS chart, actual AS x, score AS y
    FROM predictions
    UNION ALL
    SELECT model, 'residual', score, actual - score
    FROM predictions
),
placed AS (
    SELECT
        *,
        least(
            coalesce(floor(50 * (x - min(x) OVER plot) / nullif(max(x) OVER plot - min(x) OVER plot, 0)), 0),
            49
        )::INT AS x_cell,
        least(
            coalesce(floor(50 * (y - min(y) OVER plot) / nullif(max(y) OVER plot - min(y) OVER plot, 0)), 0),
            49
        )::INT AS y_cell
    FROM points
    WINDOW plot AS (PARTITION BY model, chart)
)
SELECT model, chart, x_cell, y_cell, count(*) AS n, avg(x) AS mean_x, avg(y) AS mean_y
FROM placed
GROUP BY ALL
