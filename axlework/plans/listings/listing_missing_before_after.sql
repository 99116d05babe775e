WITH gaps AS (
    SELECT column_name, value IS NULL AS at_raw, NULL AS at_before, NULL AS at_after
    FROM ${raw_listing_cells}
    UNION ALL
    SELECT feature, NULL, given IS NULL, value IS NULL
    FROM ${cleaned_listing_numbers}
    UNION ALL
    SELECT feature, NULL, given IS NULL, value IS NULL
    FROM ${cleaned_listing_categories}
)
SELECT
    column_name,
    count(*) FILTER (at_raw) AS missing_raw,
    count(*) FILTER (at_before) AS missing_before,
    count(*) FILTER (at_after) AS missing_after,
    coalesce(100 * avg(at_raw::INT), 0) AS pct_raw,
    coalesce(100 * avg(at_before::INT), 0) AS pct_before,
    coalesce(100 * avg(at_after::INT), 0) AS pct_after
FROM gaps
GROUP BY column_name
