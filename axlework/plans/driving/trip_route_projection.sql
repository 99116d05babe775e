WITH rings AS ${route_rings},
samples AS (
    SELECT DISTINCT trip_id, step, route_id, x AS sx, y AS sy
    FROM trip_samples
    WHERE x + y IS NOT NULL
),
nearest AS (
    SELECT
        samples.*,
        min({'squared': (sx - x) * (sx - x) + (sy - y) * (sy - y), 'idx': idx}).idx AS nearest_idx
    FROM samples
    JOIN route_points USING (route_id)
    GROUP BY ALL
),
adjoining AS (
    SELECT
        *,
        idx = nearest_idx AS outgoing,
        ((sx - x) * (nx - x) + (sy - y) * (ny - y)) / nullif(segment ** 2, 0) AS t,
        coalesce(t > 0 AND t < 1, false) AS inside,
        if(inside, t, 0) AS share,
        sqrt((x + share * (nx - x) - sx) ** 2 + (y + share * (ny - y) - sy) ** 2) AS distance
    FROM nearest
    JOIN rings USING (route_id)
    WHERE nearest_idx IN (idx, next_idx)
)
SELECT
    trip_id,
    step,
    route_id,
    nearest_idx,
    arc_pos + share * segment AS arc_pos,
    distance,
    distance <= 17 AS on_track
FROM adjoining
WHERE inside OR outgoing
QUALIFY row_number() OVER (
    PARTITION BY trip_id, step ORDER BY inside DESC, distance - if(outgoing, 1e-11, 0)
) = 1
