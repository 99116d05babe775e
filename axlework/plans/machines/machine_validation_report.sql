WITH cells AS (
    SELECT udi, column_name, value
    FROM (
        SELECT udi, COLUMNS(* EXCLUDE (udi, product_id, read_at))::VARCHAR
        FROM machine_readings
    )
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (udi))))
),
verdicts AS (
    SELECT 'not_null' AS rule, column_name, udi, value IS NULL AS bad
    FROM cells
    WHERE column_name NOT IN ('twf', 'hdf', 'pwf', 'osf', 'rnf')
    UNION ALL
    SELECT 'finite', column_name, udi, NOT isfinite(try_cast(value AS DOUBLE))
    FROM cells
    WHERE column_name IN ('air_temp_k', 'process_temp_k', 'torque_nm')
    UNION ALL
    SELECT 'binary', column_name, udi, coalesce(value, '') NOT IN ('0', '1')
    FROM cells
    WHERE column_name IN ('machine_failure', 'twf', 'hdf', 'pwf', 'osf', 'rnf')
    UNION ALL
    SELECT 'no_repeats', '*', udi, row_number() OVER (PARTITION BY reading) > 1
    FROM machine_readings reading
)
SELECT
    rule,
    column_name,
    count(*) FILTER (bad) AS n_bad,
    n_bad = 0 AS passed,
    coalesce(list_sort(list(DISTINCT udi) FILTER (bad))[:5], []) AS examples
FROM verdicts
GROUP BY rule, column_name
