-- The ROC area comes from the rank sum of the positives, average precision from the precision at each of them.
WITH ranked AS (
    SELECT
        *,
        (rank() OVER upwards + count(*) OVER upwards) / 2 AS mid_rank,
        avg(actual) OVER (PARTITION BY task, model ORDER BY score DESC) AS precision_here
    FROM ${binary_predictions}
    WINDOW upwards AS (PARTITION BY task, model ORDER BY score)
),
counted AS (
    SELECT
        task,
        model,
        count(*) FILTER (actual = 1 AND score >= 0.5) AS tp,
        count(*) FILTER (actual = 0 AND score >= 0.5) AS fp,
        count(*) FILTER (actual = 1 AND score < 0.5) AS fn,
        count(*) FILTER (actual = 0 AND score < 0.5) AS tn,
        sum(mid_rank * actual) AS rank_sum,
        avg(precision_here) FILTER (actual = 1) AS average_precision
    FROM ranked
    GROUP BY ALL
),
measured AS (
    SELECT
        task,
        model,
        tp,
        fp,
        fn,
        tn,
        (tp + tn) / (tp + fp + fn + tn) AS accuracy,
        tp / greatest(tp + fp, 1) AS precision,
        tp / greatest(tp + fn, 1) AS recall,
        2 * tp / greatest(2 * tp + fp + fn, 1) AS f1,
        (rank_sum - (tp + fn) * (tp + fn + 1) / 2) / nullif((tp + fn) * (fp + tn), 0) AS roc_auc,
        average_precision
    FROM counted
)
SELECT
    *,
    row_number() OVER (
        PARTITION BY task ORDER BY f1 DESC, average_precision DESC, recall DESC, model
    ) = 1 AS selected
FROM measured
