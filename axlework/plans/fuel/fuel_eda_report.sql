SELECT
    column_name,
    count(value) AS n,
    count(*) - count(value) AS missing,
    avg(value) AS mean,
    stddev_samp(value) AS std,
    min(value) AS min_value,
    quantile_cont(value, 0.25) AS q1,
    quantile_cont(value, 0.5) AS median,
    quantile_cont(value, 0.75) AS q3,
    max(value) AS max_value,
    nullif(corr(value, target), 'NaN') AS corr_with_mpg
FROM ${fuel_cells}
GROUP BY column_name
