"""Exact nearest-neighbour join between points and the vertices of the same route.

Both sides of each cogroup are bounded in size. Routes with too many points are salted across as many
groups as needed. Routes with too many vertices are split into spatially compact chunks, and each point
is joined only to the chunks that could contain its nearest vertex.
"""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from axlework.execution import (
    broadcast_if_small,
    run_concurrently,
    materialize,
    find_oversized_groups,
    get_shuffle_partitions,
)
from axlework.kernels.nearest import attach_nearest, attach_parts_in_reach
from axlework.limits import POINTS_PER_GROUP, VERTICES_PER_GROUP
from axlework.operators.ranking import top_k_per_group, with_rank

_Z_ORDER_BITS = 20


def nearest_vertex_join(
    points: DataFrame,
    vertices: DataFrame,
    key: str,
    point_id_cols: Sequence[str],
    census: DataFrame | None = None,
) -> DataFrame:
    """Join each point to the nearest vertex with the same ``key``, dropping unmatched points.

    ``points`` needs ``x`` and ``y``. ``vertices`` needs ``vertex_x``, ``vertex_y`` and the tie-breaker ``idx``,
    and is scanned more than once. ``census`` is a cheaper-to-scan superset of the points, used to detect skew.
    """
    spark = points.sparkSession
    skewed_keys, long_routes = run_concurrently(
        spark,
        [
            lambda: find_skewed_groups(points if census is None else census, [key]),
            lambda: find_oversized_groups(
                vertices, [key], VERTICES_PER_GROUP.get(spark)
            ),
        ],
    )
    if long_routes is None:
        return _join_nearest_in_group(
            points, vertices, [key], point_id_cols, skewed_keys
        )
    short_route_dfs, long_route_dfs = (
        [df.join(long_routes, key, how) for df in (points, vertices)]
        for how in ("left_anti", "left_semi")
    )
    return _join_nearest_in_group(
        *short_route_dfs, [key], point_id_cols, skewed_keys
    ).unionByName(_join_nearest_by_chunk(*long_route_dfs, key, point_id_cols))


def _join_nearest_in_group(
    points: DataFrame,
    vertices: DataFrame,
    keys: list[str],
    point_id_cols: Sequence[str],
    skewed_keys: DataFrame | None,
) -> DataFrame:
    added_fields = [field for field in vertices.schema if field.name not in keys]
    return apply_salted_cogroup(
        points, vertices, keys, point_id_cols, skewed_keys, attach_nearest, added_fields
    )


def _join_nearest_by_chunk(
    points: DataFrame, vertices: DataFrame, key: str, point_id_cols: Sequence[str]
) -> DataFrame:
    """Find each point's nearest vertex by descending a bounding-box hierarchy to its candidate chunks."""
    chunks = materialize(_chunk_vertices(vertices, key))
    (max_chunk_id,) = chunks.agg(F.max("piece")).first()
    fan_out = max(VERTICES_PER_GROUP.get(points.sparkSession), 2)
    level_spans = [1]
    while level_spans[-1] * fan_out <= max_chunk_id:
        level_spans.append(level_spans[-1] * fan_out)

    group_keys = [key, "piece"]
    candidates = materialize(
        points.selectExpr("*", "0L AS piece", "double('inf') AS reach")
    )
    for chunks_per_box in reversed(level_spans):
        boxes = _compute_bounding_boxes(chunks, key, chunks_per_box).withColumn(
            "piece", F.expr(f"part DIV {fan_out}")
        )
        skewed_keys = find_skewed_groups(candidates, group_keys)
        matched = apply_salted_cogroup(
            candidates,
            boxes,
            group_keys,
            point_id_cols,
            skewed_keys,
            attach_parts_in_reach,
            [boxes.schema["part"]],
        )
        candidates = materialize(
            matched.drop("piece").withColumnRenamed("part", "piece")
        )

    nearest_per_chunk = _join_nearest_in_group(
        candidates.drop("reach"),
        chunks,
        group_keys,
        point_id_cols,
        find_skewed_groups(candidates, group_keys),
    )
    squared_distance = F.expr(
        "(x - vertex_x) * (x - vertex_x) + (y - vertex_y) * (y - vertex_y)"
    )
    return top_k_per_group(
        nearest_per_chunk, point_id_cols, [squared_distance, F.col("idx")], 1, "_place"
    ).drop("piece", "_place")


def _compute_bounding_boxes(
    chunks: DataFrame, key: str, chunks_per_box: int
) -> DataFrame:
    """Return the bounding box and a representative vertex for each range of chunks, identified by ``part``."""
    return chunks.groupBy(key, F.expr(f"piece DIV {chunks_per_box} AS part")).agg(
        F.min("vertex_x").alias("left"),
        F.max("vertex_x").alias("right"),
        F.min("vertex_y").alias("bottom"),
        F.max("vertex_y").alias("top"),
        F.min_by("vertex_x", "idx").alias("known_x"),
        F.min_by("vertex_y", "idx").alias("known_y"),
    )


def _chunk_vertices(vertices: DataFrame, key: str) -> DataFrame:
    """Split vertices into chunks along a Z-order curve and add the chunk ID as ``piece``.

    Vertices are deduplicated by coordinates, since only the lowest ``idx`` can win a tie.
    """
    deduplicated = top_k_per_group(
        vertices, [key, "vertex_x", "vertex_y"], [F.col("idx")], 1, "_place"
    )
    extents = vertices.groupBy(key).agg(
        F.expr("min(vertex_x) AS _least_x"),
        F.expr("min(vertex_y) AS _least_y"),
        F.expr(
            "greatest(max(vertex_x) - min(vertex_x), max(vertex_y) - min(vertex_y)) AS _extent"
        ),
    )
    cell_cols = {
        f"_cell_{axis}": F.expr(
            f"bigint(try_divide(vertex_{axis} - _least_{axis}, _extent) * {2**_Z_ORDER_BITS - 1})"
        )
        for axis in "xy"
    }
    z_order_sql = " | ".join(
        f"shiftleft(_cell_x & {1 << bit}, {bit}) | shiftleft(_cell_y & {1 << bit}, {bit + 1})"
        for bit in range(_Z_ORDER_BITS)
    )
    z_indexed = (
        deduplicated.join(broadcast_if_small(extents), key)
        .withColumns(cell_cols)
        .withColumn("_curve", F.expr(z_order_sql))
    )
    ranked = with_rank(
        z_indexed.select(*vertices.columns, "_curve"),
        [key],
        [F.col("_curve"), F.col("idx")],
        "_place",
    )
    chunk_id_sql = (
        f"(_place - 1) DIV {VERTICES_PER_GROUP.get(vertices.sparkSession)} AS piece"
    )
    return ranked.selectExpr(*vertices.columns, chunk_id_sql)


def find_skewed_groups(points: DataFrame, keys: list[str]) -> DataFrame | None:
    return find_oversized_groups(
        points, keys, POINTS_PER_GROUP.get(points.sparkSession)
    )


def _with_salt_counts(
    df: DataFrame, keys: list[str], skewed_keys: DataFrame | None
) -> DataFrame:
    """Add ``_salts``, the number of salt buckets for the row's key."""
    if skewed_keys is None:
        return df.withColumn("_salts", F.lit(1))
    num_salts = F.expr(
        f"coalesce(ceil(count / {POINTS_PER_GROUP.get(df.sparkSession)}), 1)"
    )
    return (
        df.join(skewed_keys, keys, "left").withColumn("_salts", num_salts).drop("count")
    )


def apply_salted_cogroup(
    points: DataFrame,
    right_df: DataFrame,
    keys: list[str],
    point_id_cols: Sequence[str],
    skewed_keys: DataFrame | None,
    kernel: Callable,
    added_fields: Iterable[StructField],
) -> DataFrame:
    """Salt ``points``, replicate ``right_df`` across each key's salts, and apply ``kernel`` to each cogroup."""
    group_keys = [*keys, "_salt"]
    num_partitions = get_shuffle_partitions(points.sparkSession)
    salted_points, replicated_right = (
        _with_salt_counts(df, keys, skewed_keys)
        .withColumn("_salt", F.expr(salt_sql))
        .drop("_salts")
        .repartition(num_partitions, *group_keys)
        for df, salt_sql in (
            (points, f"pmod(xxhash64({', '.join(point_id_cols)}), _salts)"),
            (right_df, "explode(sequence(0L, _salts - 1))"),
        )
    )
    schema = StructType([*salted_points.schema, *added_fields]).toNullable()
    result = (
        salted_points.groupBy(*group_keys)
        .cogroup(replicated_right.groupBy(*group_keys))
        .applyInArrow(kernel, schema)
    )
    return result.drop("_salt")
