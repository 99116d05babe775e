WITH stages AS (
    SELECT
        stage,
        feature,
        v,
        quantile_cont(v, 0.25) OVER box AS q1,
        quantile_cont(v, 0.5) OVER box AS median,
        quantile_cont(v, 0.75) OVER box AS q3,
        v BETWEEN q1 - 1.5 * (q3 - q1) - 1e-9 AND q3 + 1.5 * (q3 - q1) + 1e-9 AS inside
    FROM ${cleaned_listing_numbers}
    UNPIVOT INCLUDE NULLS (v FOR stage IN (filled AS 'before', value AS 'after'))
    WHERE skewed
    WINDOW box AS (PARTITION BY stage, feature)
)
SELECT
    stage,
    feature,
    count(v) AS n,
    q1,
    median,
    q3,
    least(min(v) FILTER (inside), q1) AS whisker_low,
    greatest(max(v) FILTER (inside), q3) AS whisker_high,
    count(*) FILTER (NOT inside) AS outliers
FROM stages
GROUP BY stage, feature, q1, median, q3
