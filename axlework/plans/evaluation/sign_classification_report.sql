WITH diagonal AS (
    SELECT
        model,
        actual_class,
        n AS hits,
        sum(n) OVER (PARTITION BY model, actual_class)::BIGINT AS support,
        sum(n) OVER (PARTITION BY model, predicted_class) AS called
    FROM ${sign_confusion_matrix}
    QUALIFY actual_class = predicted_class
),
classes AS (
    SELECT
        *,
        hits / greatest(called, 1) AS p,
        hits / greatest(support, 1) AS r,
        if(hits = 0, 0, 2 * p * r / (p + r)) AS f
    FROM diagonal
)
SELECT model, actual_class::VARCHAR AS label, p AS precision, r AS recall, f AS f1, support
FROM classes
UNION ALL
SELECT model, 'macro', avg(p), avg(r), avg(f), sum(support)::BIGINT
FROM classes
GROUP BY model
UNION ALL
SELECT
    model,
    'weighted',
    weighted_avg(p, support),
    weighted_avg(r, support),
    weighted_avg(f, support),
    sum(support)::BIGINT
FROM classes
GROUP BY model
UNION ALL
SELECT model, 'accuracy', share, share, share, n
FROM (
    SELECT model, sum(hits) / sum(support) AS share, sum(support)::BIGINT AS n
    FROM classes
    GROUP BY model
)
