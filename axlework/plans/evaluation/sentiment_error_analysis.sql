SELECT
    model,
    count(*) AS n,
    count(*) FILTER (wrong) AS n_errors,
    avg(words) FILTER (wrong) AS mean_words_errors,
    avg(words) FILTER (NOT wrong) AS mean_words_correct,
    count(*) FILTER (wrong AND score BETWEEN 0.4 AND 0.6) AS uncertain_errors,
    count(*) FILTER (actual = 0) AS n_negatives,
    count(*) FILTER (wrong AND actual = 0) AS false_alarms
FROM (
    SELECT *, (score >= 0.5) != (actual = 1) AS wrong
    FROM ${binary_predictions}
    WHERE task = 'sentiment'
)
JOIN ${review_lengths} ON review_id = item_id
GROUP BY model
