WITH moves AS (
    SELECT
        trip_id,
        step,
        route_id,
        on_track,
        route_length,
        route_length / v + 5.5 AS longest,
        sample.arc_pos - lag(sample.arc_pos, 1, start.arc_pos) OVER (
            PARTITION BY trip_id, route_id ORDER BY step
        ) AS raw,
        raw - if(abs(raw) > route_length / 2, sign(raw) * route_length, 0) AS wrapped,
        greatest(-longest, least(longest, wrapped)) AS delta
    FROM ${trip_route_projection} sample
    JOIN ${route_rings} start USING (route_id)
    WHERE is_start AND route_length > 0
)
SELECT
    trip_id,
    step,
    route_id,
    on_track,
    delta,
    sum(delta) OVER (PARTITION BY trip_id, route_id ORDER BY step) AS progress,
    progress / route_length AS laps
FROM moves
