SELECT
    task,
    model,
    threshold,
    tp,
    fp,
    tp / (tp + fp) AS precision,
    tp / nullif(positives, 0) AS recall,
    fp / nullif(n - positives, 0) AS fpr,
    positives / n AS prevalence
FROM (
    SELECT DISTINCT
        task,
        model,
        score AS threshold,
        (sum(actual) OVER downwards)::BIGINT AS tp,
        (sum(1 - actual) OVER downwards)::BIGINT AS fp,
        sum(actual) OVER whole AS positives,
        count(*) OVER whole AS n
    FROM ${binary_predictions}
    WINDOW whole AS (PARTITION BY task, model), downwards AS (PARTITION BY task, model ORDER BY score DESC)
)
