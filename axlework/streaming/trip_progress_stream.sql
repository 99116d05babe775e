SELECT
    trip_id,
    route_id,
    count(*) AS n_samples,
    count(*) FILTER (NOT on_track) AS n_off_track,
    max(step) AS last_step,
    arg_max(progress, step) AS progress,
    arg_max(laps, step) AS laps
FROM ${trip_progress}
GROUP BY trip_id, route_id
