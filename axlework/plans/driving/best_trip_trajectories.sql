WITH winners AS (
    SELECT *
    FROM ${generation_history}
    QUALIFY row_number() OVER (PARTITION BY search_id ORDER BY best_fitness DESC, generation) = 1
)
SELECT DISTINCT
    winners.search_id,
    winners.generation,
    trip_id,
    route_id,
    best_fitness AS fitness,
    step,
    x,
    y,
    heading,
    speed
FROM winners
JOIN trip_samples ON trip_id = best_trip_id
WHERE x + y IS NOT NULL
