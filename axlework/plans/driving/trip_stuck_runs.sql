WITH flagged AS (
    SELECT
        trip_id,
        route_id,
        mode,
        step,
        metres < 0.5 AS slow,
        count(*) FILTER (metres >= 0.5) OVER (PARTITION BY trip_id, route_id, mode ORDER BY step) AS island
    FROM ${trip_progress}
    UNPIVOT (metres FOR mode IN (progress AS 'cumulative', delta AS 'delta'))
)
SELECT
    trip_id,
    route_id,
    mode,
    count(*) FILTER (slow) AS longest_run,
    min(step) FILTER (slow) AS first_step,
    max(step) FILTER (slow) AS last_step,
    longest_run >= 90 AS stuck
FROM flagged
GROUP BY trip_id, route_id, mode, island
QUALIFY row_number() OVER (PARTITION BY trip_id, route_id, mode ORDER BY longest_run DESC, island) = 1
