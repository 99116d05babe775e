"""Preprocessing jobs for the centre lines of closed routes."""

from pyspark.sql import DataFrame, SparkSession

from axlework.operators import routes
from axlework.sources.output import job_output
from axlework.sources.tables import Source, load

HALF_WIDTH_M = 17.0


def route_geometry(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write each vertex with its distance along the route, heading and road edges, and flag the start vertex.

    The heading points from the previous vertex to the next, the edges lie half a road width to either side, and
    trips start at the right-most vertex.
    """
    with job_output(spark, output) as out:
        return out.table(
            "routes",
            routes.compute_geometry(load(spark, source, "route_points"), HALF_WIDTH_M),
        )


def route_smoothing(spark: SparkSession, source: Source, passes: int = 2) -> DataFrame:
    """Reduce jitter in measured routes by averaging each vertex with its two neighbours.

    The window wraps around, which preserves each route's centroid. All vertices are retained with their ``idx``.
    """
    return routes.smooth_routes(load(spark, source, "route_points"), passes)


def route_resampling(
    spark: SparkSession, source: Source, points: int = 400
) -> DataFrame:
    """Resample each route to equally spaced points.

    Point 0 is the first vertex, and ``arc_pos`` is the distance from it along the route. A zero-length route
    repeats its first vertex for every point.
    """
    return routes.resample_routes(load(spark, source, "route_points"), points)
