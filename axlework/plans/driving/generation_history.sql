WITH origins AS (
    SELECT trip_id, route_id, arg_min(search_id, step) AS search_id, arg_min(generation, step) AS generation
    FROM trip_samples
    GROUP BY ALL
),
generations AS (
    SELECT
        search_id,
        generation,
        count(*) AS n_trips,
        max(fitness) AS best_fitness,
        avg(fitness) AS average_fitness,
        min(fitness) AS worst_fitness,
        first(trip_id ORDER BY fitness DESC, trip_id) AS best_trip_id,
        max(progress) AS best_progress,
        max(laps) AS best_laps
    FROM ${trip_fitness}
    JOIN origins USING (trip_id, route_id)
    GROUP BY ALL
),
records AS (
    SELECT *, max(best_fitness) OVER (PARTITION BY search_id ORDER BY generation) AS best_so_far
    FROM generations
)
SELECT *, min(generation) OVER (PARTITION BY search_id, best_so_far) AS best_so_far_generation
FROM records
