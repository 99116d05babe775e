import math
import random

import pytest

from axlework import jobs
from axlework.execution import create_local_df
from axlework.operators.nearest import nearest_vertex_join
from tests.support import by, source, collect_tuples

SQUARE = [(0.0, 0.0), (100.0, 0.0), (100.0, 100.0), (0.0, 100.0)]


def make_routes(*polygons):
    return [
        {"route_id": route_id, "idx": 10 * i, "x": x, "y": y}
        for route_id, polygon in enumerate(polygons)
        for i, (x, y) in enumerate(polygon)
    ]


def point_on_square(distance):
    side, offset = divmod(distance % 400, 100)
    return [(offset, 0), (100, offset), (100 - offset, 100), (0, 100 - offset)][side]


def make_trips(*paths):
    return [
        {
            "trip_id": trip_id,
            "step": 2 * i,
            "route_id": 0,
            "x": float(x),
            "y": float(y),
            "speed": 10.0,
        }
        for trip_id, path in enumerate(paths)
        for i, (x, y) in enumerate(path)
    ]


def test_nearest_vertex_join_is_exact_with_ties_and_distant_points(spark, both_plans):
    rng = random.Random(6)

    def random_point(extent):
        return float(rng.randint(-extent, extent)), float(rng.randint(-extent, extent))

    vertices = [
        (key, idx, *random_point(9))
        for key, count in ((1, 300), (2, 3), (4, 2))
        for idx in range(count)
    ]
    vertices += [(5, idx, 1.0, 1.0) for idx in range(20)]
    points = [
        (i, rng.choice([1, 1, 1, 2, 3, 5]), *random_point(rng.choice([10, 5000])))
        for i in range(900)
    ]
    result = nearest_vertex_join(
        create_local_df(spark, points, "id int, key int, x double, y double"),
        create_local_df(
            spark, vertices, "key int, idx int, vertex_x double, vertex_y double"
        ),
        "key",
        ["id"],
    )
    expected = [
        (
            i,
            min(
                ((x - vx) ** 2 + (y - vy) ** 2, idx)
                for vertex_key, idx, vx, vy in vertices
                if vertex_key == key
            )[1],
        )
        for i, key, x, y in points
        if key != 3
    ]
    assert sorted(collect_tuples(result.select("id", "idx"))) == expected


def test_trip_progress_counts_multiple_laps_in_both_directions(spark, both_plans):
    forward_path, backward_path = (
        [point_on_square(100 + sign * 10 * i) for i in range(1, 131)]
        for sign in (1, -1)
    )
    tables = source(
        spark,
        route_points=make_routes(SQUARE),
        trip_samples=make_trips(forward_path, backward_path),
    )
    result = jobs.trip_progress(spark, tables).toPandas().sort_values("step")
    for trip_id, sign in ((0, 1), (1, -1)):
        assert list(result[result.trip_id == trip_id].delta) == pytest.approx(
            [sign * 10] * 130
        )
        assert result[result.trip_id == trip_id].laps.iloc[-1] == pytest.approx(
            sign * 3.25
        )


def test_trip_fitness_for_each_termination_reason(spark):
    start, off_track = point_on_square(100), (50, 50)
    paths = [
        [point_on_square(110), point_on_square(120)],
        [point_on_square(110), off_track, point_on_square(130)],
        [start] * 95 + [off_track],
        [start] * 89 + [off_track],
        [off_track],
    ]
    tables = source(
        spark, route_points=make_routes(SQUARE), trip_samples=make_trips(*paths)
    )
    result = sorted(
        collect_tuples(
            jobs.trip_fitness(spark, tables).select(
                "trip_id", "steps", "reason", "fitness"
            )
        )
    )
    assert result == [
        (0, 2, "max_steps", pytest.approx(20 + 0.35 * 2 + 250 * 20 / 400)),
        (1, 2, "off_track", pytest.approx(10 + 0.35 + 250 * 10 / 400 - 40)),
        (2, 90, "stuck", pytest.approx(0.35 * 90)),
        (3, 90, "off_track", pytest.approx(0.35 * 89 - 40)),
        (4, 1, "off_track", -40),
    ]


def test_degenerate_routes(spark):
    tables = source(
        spark,
        route_points=make_routes(
            [(3.0, 4.0)], [(1.0, 1.0)] * 3, [(0.0, 0.0), (-10.0, 0.0)]
        ),
    )
    points_df = jobs.route_resampling(spark, tables, points=4).orderBy(
        "route_id", "point_no"
    )
    assert collect_tuples(points_df.select("x", "y")) == [(3, 4)] * 4 + [(1, 1)] * 4 + [
        (0, 0),
        (-5, 0),
        (-10, 0),
        (-5, 0),
    ]
    single_point_route = by(jobs.route_geometry(spark, tables), "route_id")[0]
    assert single_point_route[2:] == (0, 0, 0, 3, 4, 3, 4, True)


def test_heading_due_west_is_positive_pi(spark):
    tables = source(
        spark, route_points=make_routes([(2.0, 0.0), (1.0, 5.0), (0.0, -0.0)])
    )
    assert by(jobs.route_geometry(spark, tables), "idx")[10].heading == math.pi
