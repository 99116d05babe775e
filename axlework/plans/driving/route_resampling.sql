WITH rings AS ${route_rings},
targets AS (
    SELECT route_id, i::INT AS point_no, i * route_length / 400 AS target
    FROM rings, range(400) AS points(i)
    WHERE place = 0
),
segments AS (
    SELECT *
    FROM rings
    WHERE segment > 0 OR (route_length = 0 AND place = 0)
)
SELECT
    targets.route_id,
    point_no,
    target AS arc_pos,
    x + coalesce((target - segments.arc_pos) / nullif(segment, 0), 0) * (nx - x) AS x,
    y + coalesce((target - segments.arc_pos) / nullif(segment, 0), 0) * (ny - y) AS y
FROM targets
ASOF JOIN segments ON segments.route_id = targets.route_id AND segments.arc_pos <= target
