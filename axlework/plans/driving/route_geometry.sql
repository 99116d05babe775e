SELECT
    route_id,
    idx,
    arc_pos,
    route_length,
    atan2(ny - py, nx - px) AS heading,
    x - 17 * b AS left_x,
    y + 17 * a AS left_y,
    x + 17 * b AS right_x,
    y - 17 * a AS right_y,
    is_start
FROM (
    SELECT
        *,
        if(place = v - 1, x, nx) - if(place = 0, x, px) AS dx,
        if(place = v - 1, y, ny) - if(place = 0, y, py) AS dy,
        nullif(sqrt(dx * dx + dy * dy), 0) AS norm,
        coalesce(dx / norm, 0) AS a,
        coalesce(dy / norm, 0) AS b
    FROM ${route_rings}
)
