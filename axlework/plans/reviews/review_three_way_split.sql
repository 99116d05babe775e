WITH placed AS (
    SELECT
        review_id,
        sentiment,
        row_number() OVER (PARTITION BY sentiment ORDER BY md5(review_id || '|42'), review_id) AS place,
        count(*) OVER () AS n,
        count(*) FILTER (sentiment = 0) OVER () AS negatives
    FROM ${review_corpus_cleaning}
),
quotas AS (
    SELECT
        *,
        (n + 4) // 5 AS held,
        (held + 1) // 2 AS tested,
        (2 * held * negatives + n) // (2 * n) AS held_negatives,
        (2 * tested * held_negatives + held) // (2 * held) AS tested_negatives
    FROM placed
)
SELECT
    review_id,
    sentiment,
    CASE
        WHEN place <= if(sentiment = 0, tested_negatives, tested - tested_negatives) THEN 'test'
        WHEN place <= if(sentiment = 0, held_negatives, held - held_negatives) THEN 'validation'
        ELSE 'train'
    END AS split
FROM quotas
