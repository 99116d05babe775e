WITH cells AS (
    SELECT *, md5(listing_id || '|42') >= '4' AS trains
    FROM ${listing_numbers}
    WHERE feature != 'selling_price'
),
medians AS (
    SELECT
        feature,
        count(*) FILTER (trains) AS train_rows,
        count(*) FILTER (NOT trains) AS test_rows,
        median(value) FILTER (trains) AS train_median,
        median(value) AS pooled_median
    FROM cells
    GROUP BY feature
),
fenced AS (
    SELECT
        feature,
        coalesce(value, train_median) AS v,
        quantile_cont(v, 0.25) OVER whole AS q1,
        quantile_cont(v, 0.75) OVER whole AS q3,
        q1 - 1.5 * (q3 - q1) AS lower_fence,
        q3 + 1.5 * (q3 - q1) AS upper_fence,
        least(greatest(v, lower_fence), upper_fence) AS capped
    FROM cells
    JOIN medians USING (feature)
    WHERE trains
    WINDOW whole AS (PARTITION BY feature)
)
SELECT medians.*, lower_fence, upper_fence, avg(capped) AS capped_mean, stddev_pop(capped) AS capped_std
FROM medians
LEFT JOIN fenced USING (feature)
GROUP BY ALL
