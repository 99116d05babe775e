SELECT
    feature,
    variant,
    round(avg(v), 4) AS mean,
    round(stddev_samp(v), 4) AS std,
    round(median(v), 4) AS median,
    round(quantile_cont(v, 0.75) - quantile_cont(v, 0.25), 4) AS iqr
FROM ${rescaled_listing_numbers}
UNPIVOT INCLUDE NULLS (v FOR variant IN (raw, standard, robust))
WHERE skewed
GROUP BY ALL
