"""Closed polylines: ``route_id``, vertex order ``idx``, ``x`` and ``y``. The last vertex connects to the first."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from axlework.operators.ordering import OrderedRows, estimate_max_group_size


def _order_vertices(points: DataFrame) -> OrderedRows:
    vertices = points.select("route_id", "idx", "x", "y")
    return OrderedRows.by_position(
        vertices,
        ["route_id"],
        "idx",
        estimate_max_group_size(vertices, ["route_id"], "idx"),
    )


def _with_neighbours(route: OrderedRows) -> OrderedRows:
    """Add adjacent vertices: ``before`` and ``after`` are null at the ends, while ``prev`` and ``next`` wrap around."""
    point = F.struct("x", "y")
    return (
        route.overall(
            first_point=F.min_by(point, "idx"), last_point=F.max_by(point, "idx")
        )
        .previous(before=point)
        .following(after=point)
        .derive(
            prev=F.coalesce("before", "last_point"),
            next=F.coalesce("after", "first_point"),
        )
    )


def build_segments(points: DataFrame) -> DataFrame:
    """Return the segment from each vertex to the next. A single-vertex route yields a zero-length segment."""
    endpoint_exprs = ["x AS from_x", "y AS from_y", "next.x AS to_x", "next.y AS to_y"]
    return (
        _with_neighbours(_order_vertices(points))
        .result()
        .selectExpr("route_id", "idx", *endpoint_exprs)
    )


def compute_arc_lengths(points: DataFrame) -> DataFrame:
    """Return each vertex with its neighbours, outgoing ``segment`` length and ``arc_pos`` along the route.

    Every row also includes ``route_length``, ``n_vertices`` and ``start``, the right-most vertex.
    """
    return (
        _with_neighbours(_order_vertices(points))
        .derive(
            segment=F.expr(
                "sqrt((next.x - x) * (next.x - x) + (next.y - y) * (next.y - y))"
            )
        )
        .earlier(behind=(F.sum, F.col("segment")))
        .derive(arc_pos=F.expr("coalesce(behind, 0D)"))
        .overall(
            route_length=F.expr("max(arc_pos + segment)"),
            n_vertices=F.expr("count(1)"),
            start=F.expr("min(struct(-x AS leftwards, idx, arc_pos))"),
        )
        .result()
    )


def compute_geometry(points: DataFrame, half_width: float) -> DataFrame:
    """Compute arc positions, headings and road edges, and flag the start vertex.

    Headings wrap around the closing segment; the road edges at the first and last vertex do not.
    """
    return (
        compute_arc_lengths(points)
        .withColumns(
            {
                f"along_{axis}": F.expr(
                    f"coalesce(after.{axis}, {axis}) - coalesce(before.{axis}, {axis})"
                )
                for axis in "xy"
            }
        )
        .withColumn(
            "stretch",
            F.expr(f"coalesce(try_divide({half_width}D, hypot(along_x, along_y)), 0D)"),
        )
        .selectExpr(
            "route_id",
            "idx",
            "arc_pos",
            "route_length",
            "atan2(next.y - prev.y, next.x - prev.x) AS heading",
            "x - stretch * along_y AS left_x",
            "y + stretch * along_x AS left_y",
            "x + stretch * along_y AS right_x",
            "y - stretch * along_x AS right_y",
            "idx = start.idx AS is_start",
        )
    )


def smooth_routes(points: DataFrame, passes: int) -> DataFrame:
    """Apply a three-point moving average to each route's vertices, ``passes`` times."""
    route = _order_vertices(points)
    for _ in range(passes):
        route = _with_neighbours(route).derive(
            **{
                axis: F.expr(f"(prev.{axis} + {axis} + next.{axis}) / 3")
                for axis in "xy"
            }
        )
    return route.rows.select("route_id", "idx", "x", "y")


def resample_routes(points: DataFrame, num_points: int) -> DataFrame:
    """Resample each route to ``num_points`` equally spaced points, starting at its first vertex.

    Each segment emits the points that fall on it, so no join or search is needed.
    """

    def count_points_before_sql(distance: str) -> str:
        return f"int(least(coalesce(ceil(try_divide({num_points} * ({distance}), route_length)), 0), {num_points}))"

    segments = compute_arc_lengths(points).selectExpr(
        "*",
        f"{count_points_before_sql('arc_pos')} AS first_no",
        f"if(after IS NULL, {num_points}, {count_points_before_sql('arc_pos + segment')}) AS end_no",
    )
    return (
        segments.where("first_no < end_no")
        .selectExpr("*", "explode(sequence(first_no, end_no - 1)) AS point_no")
        .withColumn("target", F.expr(f"point_no * route_length / {num_points}"))
        .withColumn(
            "share", F.expr("coalesce(try_divide(target - arc_pos, segment), 0D)")
        )
        .selectExpr(
            "route_id",
            "point_no",
            "target AS arc_pos",
            *(f"{axis} + share * (next.{axis} - {axis}) AS {axis}" for axis in "xy"),
        )
    )
