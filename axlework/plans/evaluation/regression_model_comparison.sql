WITH measures AS (
    SELECT
        model,
        fold,
        grouping(fold) = 1 AS overall,
        count(*) AS n,
        avg(abs(actual - score)) AS mae,
        sqrt(avg((actual - score) ** 2)) AS rmse,
        CASE
            WHEN count(DISTINCT actual) > 1 THEN 1 - sum((actual - score) ** 2) / (count(*) * var_pop(actual))
        END AS r2
    FROM ${price_predictions}
    GROUP BY GROUPING SETS ((model), (model, fold))
)
SELECT
    whole.model,
    whole.n,
    whole.mae,
    whole.rmse,
    whole.r2,
    count(part.fold)::INT AS n_folds,
    avg(part.mae) AS cv_mae_mean,
    stddev_pop(part.mae) AS cv_mae_std,
    avg(part.rmse) AS cv_rmse_mean,
    stddev_pop(part.rmse) AS cv_rmse_std,
    avg(part.r2) AS cv_r2_mean,
    stddev_pop(part.r2) AS cv_r2_std,
    row_number() OVER (ORDER BY whole.rmse, whole.model) = 1 AS selected
FROM measures whole
LEFT JOIN measures part ON part.model = whole.model AND part.fold IS NOT NULL
WHERE whole.overall
GROUP BY whole.model, whole.n, whole.mae, whole.rmse, whole.r2
