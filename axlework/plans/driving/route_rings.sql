-- Each vertex with its neighbours around the ring and its distance from the first vertex.
WITH numbered AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY route_id ORDER BY idx) - 1 AS place,
        count(*) OVER (PARTITION BY route_id) AS v
    FROM route_points
),
linked AS (
    SELECT
        here.*,
        prior.idx AS prev_idx,
        prior.x AS px,
        prior.y AS py,
        later.idx AS next_idx,
        later.x AS nx,
        later.y AS ny,
        sqrt((later.x - here.x) ** 2 + (later.y - here.y) ** 2) AS segment
    FROM numbered here
    JOIN numbered prior ON prior.route_id = here.route_id AND prior.place = (here.place + here.v - 1) % here.v
    JOIN numbered later ON later.route_id = here.route_id AND later.place = (here.place + 1) % here.v
)
SELECT
    *,
    coalesce(
        sum(segment) OVER (route ORDER BY idx ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0
    ) AS arc_pos,
    sum(segment) OVER route AS route_length,
    row_number() OVER (route ORDER BY x DESC, idx) = 1 AS is_start
FROM linked
WINDOW route AS (PARTITION BY route_id)
