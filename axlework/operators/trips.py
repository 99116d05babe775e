"""Position samples along closed routes: map matching, progress and runs of slow samples.

Samples have ``trip_id``, ``step``, ``route_id``, ``x`` and ``y``. Rows with the same trip and step are duplicates.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from axlework.execution import materialize
from axlework.operators import routes
from axlework.operators.nearest import nearest_vertex_join
from axlework.operators.ordering import OrderedRows

TRIP_KEYS = ["trip_id", "route_id"]


def build_route_index(points: DataFrame) -> DataFrame:
    """Materialize the vertices with all map-matching columns, so that samples are joined to their route only once."""
    return materialize(
        routes.compute_arc_lengths(points).selectExpr(
            "route_id",
            "idx",
            "x AS vertex_x",
            "y AS vertex_y",
            *(
                f"{neighbour}.{axis} - {axis} AS to_{neighbour}_{axis}"
                for neighbour in ("prev", "next")
                for axis in "xy"
            ),
            "arc_pos AS arc_leaving",
            "if(before IS NULL, route_length, arc_pos) AS arc_arriving",
            "start.arc_pos AS arc_at_start",
            "route_length",
            "n_vertices",
        )
    )


def _project_onto_segment(neighbour: str) -> Column:
    """Project a sample onto the segment from its nearest vertex to ``neighbour``; null unless strictly inside it."""
    squared_length = (
        f"(to_{neighbour}_x * to_{neighbour}_x + to_{neighbour}_y * to_{neighbour}_y)"
    )
    dot = f"(off_x * to_{neighbour}_x + off_y * to_{neighbour}_y)"
    cross = f"(off_x * to_{neighbour}_y - off_y * to_{neighbour}_x)"
    return F.expr(
        f"""if({dot} > 0 AND {dot} < {squared_length},
               struct({dot} / sqrt({squared_length}) AS along, abs({cross}) / sqrt({squared_length}) AS aside), NULL)"""
    )


def project_onto_route(
    samples: DataFrame,
    route_index: DataFrame,
    half_width: float,
    passthrough_columns: Sequence[str] = (),
) -> DataFrame:
    """Match samples to their routes, adding ``nearest_idx``, ``arc_pos``, ``distance`` and ``on_track``.

    Duplicates and samples without coordinates are dropped. The matched point is the closer projection onto the
    two segments adjacent to the nearest vertex, falling back to the vertex itself.
    """
    valid_samples = (
        samples.select(*TRIP_KEYS, "step", "x", "y", *passthrough_columns)
        .dropna(subset=["x", "y"])
        .distinct()
    )
    return (
        nearest_vertex_join(
            valid_samples, route_index, "route_id", ["trip_id", "step"], census=samples
        )
        .withColumns({"off_x": F.expr("x - vertex_x"), "off_y": F.expr("y - vertex_y")})
        .withColumns(
            {
                "ahead": _project_onto_segment("next"),
                "behind": _project_onto_segment("prev"),
            }
        )
        .selectExpr(
            "trip_id",
            "step",
            "route_id",
            "idx AS nearest_idx",
            """CASE WHEN behind.aside < coalesce(ahead.aside, double('inf')) THEN arc_arriving - behind.along
               ELSE arc_leaving + coalesce(ahead.along, 0D) END AS arc_pos""",
            "coalesce(least(ahead.aside, behind.aside), sqrt(off_x * off_x + off_y * off_y)) AS distance",
            "arc_at_start",
            "route_length",
            "n_vertices",
            *passthrough_columns,
        )
        .withColumn("on_track", F.col("distance") <= half_width)
    )


def compute_progress(
    projected_samples: DataFrame, max_group_size: int, max_travel: float
) -> OrderedRows:
    """Add the signed ``delta``, ``progress`` and ``laps`` of each trip, measured from the route's start.

    Each delta takes the shorter direction around the route, so crossing the first vertex causes no jump. It is
    clamped to the mean vertex spacing plus ``max_travel``, so a position glitch cannot add a lap.
    ``max_group_size`` is the result of ``estimate_max_group_size`` for the trips.
    """
    max_delta = f"(route_length / n_vertices + {max_travel}D)"
    wrapped_delta = """CASE WHEN change > route_length / 2 THEN change - route_length
                          WHEN change < -route_length / 2 THEN change + route_length ELSE change END"""
    return (
        OrderedRows.by_position(
            projected_samples.where("route_length > 0"),
            TRIP_KEYS,
            "step",
            max_group_size,
        )
        .previous(arc_before=F.col("arc_pos"))
        .derive(change=F.expr("arc_pos - coalesce(arc_before, arc_at_start)"))
        .derive(
            delta=F.expr(f"least(greatest({wrapped_delta}, -{max_delta}), {max_delta})")
        )
        .running(progress=(F.sum, F.col("delta")), row_no=(F.sum, F.lit(1)))
        .derive(laps=F.expr("progress / route_length"))
    )


def with_streaks(trips: OrderedRows, **conditions: Column) -> OrderedRows:
    """Add a column per condition counting the consecutive matching rows that end at the current row.

    ``trips`` must come from ``compute_progress``.
    """
    last_break_aggs = {
        f"_{name}_break": (F.max, F.when(~condition, F.col("row_no")))
        for name, condition in conditions.items()
    }
    streak_lengths = {
        name: F.expr(f"row_no - coalesce(_{name}_break, 0)") for name in conditions
    }
    return trips.running(**last_break_aggs).derive(**streak_lengths)
