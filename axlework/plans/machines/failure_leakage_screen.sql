SELECT
    flag,
    count(*) FILTER (raised = 1) AS flagged,
    count(*) FILTER (raised = 1 AND machine_failure = 1) AS flagged_failures,
    flagged_failures / nullif(flagged, 0) AS failure_share,
    flagged_failures / nullif(sum(machine_failure), 0) AS coverage,
    coalesce(failure_share > 0.9, false) AS leaks
FROM (
    SELECT *, (1 IN (twf, hdf, pwf, osf, rnf))::INT AS "any"
    FROM ${finite_readings}
    WHERE machine_failure IN (0, 1)
)
UNPIVOT INCLUDE NULLS (raised FOR flag IN (twf, hdf, pwf, osf, rnf, "any"))
GROUP BY flag
