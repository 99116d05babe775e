WITH cells AS (
    SELECT *
    FROM ${listing_numbers}
    WHERE feature NOT IN ('year', 'seats')
),
fences AS (
    SELECT
        feature,
        count(value) AS n,
        quantile_cont(value, 0.25) AS q1,
        quantile_cont(value, 0.75) AS q3,
        q3 - q1 AS iqr,
        q1 - 1.5 * iqr AS lower_fence,
        q3 + 1.5 * iqr AS upper_fence
    FROM cells
    GROUP BY feature
)
SELECT *, 100 * outlier_count / greatest(n, 1) AS outlier_pct
FROM (
    SELECT
        fences.*,
        count(*) FILTER (value NOT BETWEEN lower_fence - 1e-9 AND upper_fence + 1e-9) AS outlier_count
    FROM fences
    JOIN cells USING (feature)
    GROUP BY ALL
)
