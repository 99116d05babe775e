"""Ray-cast distances from positions to the road edge, using a spatial join with the route's segments.

A grid index joins each position only to the segments within range of its rays. Cells with many positions are
salted and cells with many segments are split into chunks, so both sides of each cogroup are bounded. Each chunk
produces a bitmask of the on-road steps along each ray, and the masks of all chunks are merged with a bitwise OR.
"""

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from axlework.execution import broadcast_if_small, materialize
from axlework.kernels.rays import STEPS_PER_WORD, attach_coverage
from axlework.limits import VERTICES_PER_GROUP
from axlework.operators import routes
from axlework.operators.nearest import find_skewed_groups, apply_salted_cogroup

# Points within this tolerance of the edge are treated as on it, so floating-point error cannot change the result.
EDGE_TOLERANCE = 1e-9

_CELL_KEYS = ["route_id", "cell_x", "cell_y"]


def with_edge_distances(
    samples: DataFrame,
    route_points: DataFrame,
    sample_id_cols: Sequence[str],
    angles: Sequence[float],
    max_range: int,
    half_width: float,
) -> DataFrame:
    """Add ``distances``: the first integer step off the road along each ray, capped at ``max_range``.

    ``angles`` are relative to the heading. ``samples`` needs ``route_id``, ``x``, ``y`` and ``heading``.
    Samples are deduplicated, and those whose route has no ``route_points`` are dropped.
    """
    segments = materialize(routes.build_segments(route_points))
    search_radius = max_range + half_width + 1
    # A route's cells are at least as large as its longest segment, so each segment is replicated to at most nine cells.
    cell_size_sql = f"greatest({4 * search_radius}, max(abs(to_x - from_x)), max(abs(to_y - from_y))) AS side"
    cell_sizes = broadcast_if_small(
        segments.groupBy("route_id").agg(F.expr(cell_size_sql))
    )

    cell_segments = segments.join(cell_sizes, "route_id")
    for axis in "xy":
        endpoints_sql = f"(from_{axis}, to_{axis})"
        cell_range_sql = f"sequence(floor((least{endpoints_sql} - {search_radius}) / side), floor((greatest{endpoints_sql} + {search_radius}) / side))"
        cell_segments = cell_segments.withColumn(
            f"cell_{axis}", F.explode(F.expr(cell_range_sql))
        )
    num_chunks = F.ceil(
        F.count("*") / VERTICES_PER_GROUP.get(route_points.sparkSession)
    )
    chunk_counts = broadcast_if_small(
        cell_segments.groupBy(*_CELL_KEYS).agg(num_chunks.alias("pieces"))
    )
    chunked_segments = cell_segments.join(chunk_counts, _CELL_KEYS).withColumn(
        "piece", F.expr("pmod(xxhash64(idx), pieces)")
    )
    replicated_samples = (
        samples.join(cell_sizes, "route_id")
        .selectExpr("*", "floor(x / side) AS cell_x", "floor(y / side) AS cell_y")
        .join(chunk_counts, _CELL_KEYS, "left")
        .withColumn("piece", F.expr("explode(sequence(0L, coalesce(pieces, 1) - 1))"))
        .drop("side", "pieces")
    )

    group_keys = [*_CELL_KEYS, "piece"]
    words_per_ray = math.ceil(max_range / STEPS_PER_WORD)

    def compute_coverage(positions: pa.Table, nearby_segments: pa.Table) -> pa.Table:
        return attach_coverage(
            positions,
            nearby_segments,
            angles,
            words_per_ray,
            half_width + EDGE_TOLERANCE,
        )

    def build_distance_sql(ray_index: int) -> str:
        masks = [
            f"bit_or(covered[{ray_index * words_per_ray + word_index}])"
            for word_index in range(words_per_ray)
        ]
        first_off_road_steps = (
            f"{word_index * STEPS_PER_WORD + 1} + nullif(bit_count({mask} & ~({mask} + 1)), {STEPS_PER_WORD})"
            for word_index, mask in enumerate(masks)
        )
        return f"least({max_range}, {', '.join(first_off_road_steps)})"

    added_fields = StructType.fromDDL("covered array<bigint>")
    coverage_df = apply_salted_cogroup(
        replicated_samples,
        chunked_segments,
        group_keys,
        sample_id_cols,
        find_skewed_groups(replicated_samples, group_keys),
        compute_coverage,
        added_fields,
    )
    distances_sql = ", ".join(map(build_distance_sql, range(len(angles))))
    return coverage_df.groupBy(*samples.columns).agg(
        F.expr(f"array({distances_sql}) AS distances")
    )
