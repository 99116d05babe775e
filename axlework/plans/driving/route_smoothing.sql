WITH once AS (
    SELECT route_id, idx, prev_idx, next_idx, (px + x + nx) / 3 AS x, (py + y + ny) / 3 AS y
    FROM ${route_rings}
)
SELECT here.route_id, here.idx, (prior.x + here.x + later.x) / 3 AS x, (prior.y + here.y + later.y) / 3 AS y
FROM once here
JOIN once prior ON prior.route_id = here.route_id AND prior.idx = here.prev_idx
JOIN once later ON later.route_id = here.route_id AND later.idx = here.next_idx
