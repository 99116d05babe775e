WITH cells AS (
    SELECT model, actual_class, predicted_class, count(*) AS found
    FROM ${sign_choices}
    WHERE actual_class IS NOT NULL
    GROUP BY ALL
),
grid AS (
    SELECT model, a::INT AS actual_class, p::INT AS predicted_class
    FROM (SELECT DISTINCT model FROM cells), range(43) AS actuals(a), range(43) AS predictions(p)
)
SELECT
    model,
    actual_class,
    predicted_class,
    coalesce(found, 0) AS n,
    n / sum(found) OVER (PARTITION BY model, actual_class) AS row_share
FROM grid
LEFT JOIN cells USING (model, actual_class, predicted_class)
