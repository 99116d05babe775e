WITH samples AS (
    SELECT
        *,
        CASE
            WHEN NOT on_track THEN 'off_track'
            WHEN count(*) FILTER (progress < 0.5) OVER last_ninety = 90 THEN 'stuck'
        END AS ending
    FROM ${trip_progress}
    JOIN (SELECT DISTINCT trip_id, step, speed FROM trip_samples) USING (trip_id, step)
    WINDOW last_ninety AS (
        PARTITION BY trip_id, route_id ORDER BY step ROWS BETWEEN 89 PRECEDING AND CURRENT ROW
    )
),
walked AS (
    SELECT *
    FROM samples
    QUALIFY step <= coalesce(
        min(step) FILTER (ending IS NOT NULL) OVER (PARTITION BY trip_id, route_id), step
    )
),
trips AS (
    SELECT
        trip_id,
        route_id,
        count(*) AS steps,
        coalesce(max(ending), 'max_steps') AS reason,
        greatest(arg_max(progress, step) FILTER (on_track), 0) AS progress,
        coalesce(arg_max(laps, step) FILTER (on_track), 0) AS laps,
        coalesce(sum(0.1 * speed) FILTER (on_track), 0) AS speed_integral
    FROM walked
    GROUP BY trip_id, route_id
)
SELECT *, progress + 0.35 * speed_integral + 250 * laps - if(reason = 'off_track', 40, 0) AS fitness
FROM trips
