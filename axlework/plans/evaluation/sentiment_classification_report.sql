WITH decisions AS (
    SELECT model, actual, (score >= 0.5)::INT AS called
    FROM ${binary_predictions}
    WHERE task = 'sentiment'
),
classes AS (
    SELECT
        model,
        label,
        count(*) FILTER (actual = label) AS support,
        count(*) FILTER (actual = label AND called = label) AS hits,
        hits / greatest(count(*) FILTER (called = label), 1) AS p,
        hits / greatest(support, 1) AS r,
        if(hits = 0, 0, 2 * p * r / (p + r)) AS f
    FROM decisions, range(2) AS labels(label)
    GROUP BY model, label
)
SELECT model, label::VARCHAR AS label, p AS precision, r AS recall, f AS f1, support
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
    SELECT model, avg((actual = called)::INT) AS share, count(*) AS n
    FROM decisions
    GROUP BY model
)
