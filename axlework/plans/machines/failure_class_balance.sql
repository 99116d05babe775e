WITH classes AS (
    SELECT machine_failure, count(*) AS n
    FROM ${machine_features}
    GROUP BY machine_failure
)
SELECT
    machine_failure,
    n,
    n / sum(n) OVER () AS share,
    avg(n) OVER () / n AS weight,
    max(n) OVER () / min(n) OVER () AS imbalance
FROM classes
