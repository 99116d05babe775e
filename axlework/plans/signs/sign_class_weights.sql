SELECT
    class_id,
    n,
    n / sum(n) OVER () AS share,
    avg(n) OVER () / n AS weight,
    max(n) OVER () / min(n) OVER () AS imbalance
FROM (
    SELECT class_id, count(*) AS n
    FROM ${sign_dataset_index}
    WHERE subset = 'train'
    GROUP BY class_id
)
