SELECT raw.*, rows_loaded - rows_dropped - rows_final AS duplicates_removed, kept.*
FROM (
    SELECT
        count(*) AS rows_loaded,
        count(*) FILTER (body = '') AS missing_text,
        count(*) FILTER (overall IS NULL) AS missing_rating,
        count(*) FILTER (overall = 3) AS neutral,
        count(*) FILTER (body = '' OR overall IS NULL OR overall = 3) AS rows_dropped
    FROM ${stripped_reviews}
) raw POSITIONAL
JOIN (
    SELECT
        count(*) AS rows_final,
        count(*) FILTER (sentiment = 0) AS n_negative,
        count(*) FILTER (sentiment = 1) AS n_positive,
        avg(sentiment) AS positive_share,
        min(words) AS words_min,
        quantile_cont(words, 0.5) AS words_median,
        avg(words) AS words_mean,
        quantile_cont(words, 0.95) AS words_p95,
        max(words) AS words_max
    FROM ${review_lengths}
) kept
