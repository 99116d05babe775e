WITH cells AS (
    SELECT
        *,
        if(column_name IN ('year', 'selling_price', 'km_driven', 'seats'), 'number', 'text') AS kind,
        CASE WHEN kind = 'number' THEN value::DOUBLE END AS v
    FROM ${raw_listing_cells}
)
SELECT
    column_name,
    kind,
    count(*) AS n_rows,
    count(*) - count(value) AS missing,
    100 * missing / n_rows AS missing_pct,
    count(DISTINCT value) AS n_distinct,
    CASE WHEN kind = 'number' THEN count(*) FILTER (v = 0) END AS zeros,
    CASE WHEN kind = 'number' THEN count(*) FILTER (v < 0) END AS negatives,
    avg(v) AS mean,
    stddev_samp(v) AS std,
    min(v) AS min_value,
    quantile_cont(v, 0.25) AS q1,
    quantile_cont(v, 0.5) AS median,
    quantile_cont(v, 0.75) AS q3,
    max(v) AS max_value
FROM cells
GROUP BY column_name, kind
