"""Approximate nearest neighbour search using shifted space-filling curves.

Nearby vectors tend to be close on a Hilbert curve, unless a cell boundary separates them. Each curve uses its own
projection and shift, and therefore has different boundaries. All vectors and queries are range-partitioned by
curve key. Each query is compared with the vectors within a window of positions on every curve, and the resulting
candidates are merged and ranked by exact distance.

The window size is calibrated so that a sample of probe vectors reaches the target recall against their exact
neighbours. It stays small for clustered vectors and approaches a full scan for unstructured ones.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from axlework.execution import (
    collect_aggregates,
    create_local_df,
    materialize,
    get_shuffle_partitions,
)
from axlework.functions.hashing import SEED
from axlework.kernels.batches import iter_chunks, to_list_array, to_matrix
from axlework.llm.hilbert import Curve
from axlework.llm.sampling import bounded_sample
from axlework.operators.ordering import OrderedRows

# Point roles. On equal keys, queries and probes sort first, so their windows cover the smallest candidate ids.
QUERY, PROBE, CANDIDATE = 0, 1, 2

_PAIR_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class CurveSettings:
    """Settings for a search over ``curves`` Hilbert curves, each with ``dimensions`` projected coordinates.

    A sample of ``sample_size`` vectors is used to scale the curves and, unless ``window`` is set, to calibrate
    the window for the target ``recall``. Each group holds at most ``page_rows`` vectors and ``batch_rows``
    queries; these two settings bound task memory and do not affect the result.
    """

    curves: int = 16
    dimensions: int = 12
    recall: float = 0.98
    window: int | None = None
    sample_size: int = 256
    page_rows: int = 1024
    batch_rows: int = 4096
    seed: int = SEED


def find_nearest_neighbours(
    vectors_df: DataFrame,
    queries_df: DataFrame,
    k: int = 10,
    settings: CurveSettings = CurveSettings(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score`` for the ``k`` nearest vectors found per query.

    The score is the Euclidean distance in double precision, with ties broken by the smaller id. A query never
    matches its own id, and matches all other vectors if there are at most ``k``. Rows are ignored if the id is
    null, or if the vector is null, is all zeros, has a null or non-finite component, or differs from the most
    common length. Duplicate ids are deduplicated by keeping the lexicographically smallest vector. The result is
    empty if there are no vectors or no queries.
    """
    spark = vectors_df.sparkSession
    valid_df = materialize(_select_valid_vectors(vectors_df, id_column, vector_column))
    most_common_dim = (
        valid_df.groupBy(F.size("vector").alias("width"))
        .count()
        .orderBy(F.desc("count"), "width")
        .first()
    )
    if most_common_dim is None:
        return _rank_top_k(
            create_local_df(spark, [], from_arrow_schema(_PAIR_SCHEMA).toDDL()), k
        )
    has_expected_dim = F.size("vector") == most_common_dim["width"]
    candidates_df = valid_df.where(has_expected_dim)
    sample = bounded_sample(
        candidates_df,
        most_common_dim["count"],
        settings.sample_size,
        "id",
        settings.seed,
    ).toArrow()
    rng = np.random.default_rng(settings.seed)
    curves = [
        Curve.fit(_to_vector_matrix(sample), settings.dimensions, rng)
        for _ in range(settings.curves)
    ]

    dfs_by_role = {
        QUERY: _select_valid_vectors(queries_df, id_column, vector_column).where(
            has_expected_dim
        ),
        PROBE: spark.createDataFrame(sample, candidates_df.schema),
        CANDIDATE: candidates_df,
    }
    points_df = reduce(
        DataFrame.union,
        (df.withColumn("role", F.lit(role)) for role, df in dfs_by_role.items()),
    )
    points_df = materialize(_with_curve_keys(points_df, curves))
    positions_df = materialize(_compute_curve_positions(points_df))
    window = settings.window or _calibrate_window(
        settings.recall, _find_exact_neighbours(candidates_df, sample, k), positions_df
    )
    return _rank_top_k(
        _search_windows(points_df, positions_df, max(window, k + 1), k, settings), k
    )


def _select_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    is_finite = F.forall("vector", lambda value: F.abs(value) < float("inf"))
    return (
        df.select(
            df[id_column].cast("long").alias("id"), df[vector_column].alias("vector")
        )
        .where(
            F.col("id").isNotNull()
            & is_finite
            & F.exists("vector", lambda value: value != 0)
        )
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
    )


def _with_curve_keys(points_df: DataFrame, curves: Sequence[Curve]) -> DataFrame:
    def add_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _to_vector_matrix(batch)
            yield batch.append_column(
                "keys",
                to_list_array(
                    np.column_stack([curve.keys(vectors) for curve in curves])
                ),
            )

    return points_df.mapInArrow(
        add_keys, f"{points_df.schema.toNullable().toDDL()}, keys array<long>"
    )


def _compute_curve_positions(points_df: DataFrame) -> DataFrame:
    """Compute the running counts of candidates (``place``) and queries (``turn``) at each point on each curve."""
    keyed_df = points_df.select(
        "role", "id", F.posexplode("keys").alias("curve", "key")
    )
    sort_columns = [F.col("key"), F.col("role"), F.col("id")]
    is_candidate, is_query = (
        (F.col("role") == role).cast("long") for role in (CANDIDATE, QUERY)
    )
    ordered_points = OrderedRows.in_ranges(
        keyed_df,
        ["curve"],
        sort_columns,
        get_shuffle_partitions(points_df.sparkSession),
    )
    return (
        ordered_points.running(place=(F.sum, is_candidate), turn=(F.sum, is_query))
        .result()
        .drop("key")
    )


def _find_exact_neighbours(
    candidates_df: DataFrame, probes: pa.Table, k: int
) -> DataFrame:
    """Find the exact neighbours of a small set of ``probes`` with one brute-force pass over all candidates."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, 8192):
            yield from _find_top_k(probes, chunk, k).to_batches()

    return materialize(
        _rank_top_k(
            candidates_df.mapInArrow(search_partition, from_arrow_schema(_PAIR_SCHEMA)),
            k,
        )
    )


def _calibrate_window(
    recall: float, ground_truth_df: DataFrame, positions_df: DataFrame
) -> int:
    """Return the smallest window that achieves ``recall`` on ``ground_truth_df``, which has k rows per probe.

    A neighbour counts as found if it is within the probe's window on at least one curve.
    """

    def lookup_positions(role: int, id_column: str, position_column: str) -> DataFrame:
        role_positions_df = (
            positions_df.where(F.col("role") == role)
            .select("curve", "id", "place")
            .toDF("curve", id_column, position_column)
        )
        return role_positions_df.join(
            F.broadcast(ground_truth_df.select("query_id", "vec_id")), id_column
        )

    gaps_df = (
        lookup_positions(PROBE, "query_id", "here")
        .join(
            lookup_positions(CANDIDATE, "vec_id", "there"),
            ["query_id", "vec_id", "curve"],
        )
        .groupBy("query_id", "vec_id")
        .agg(F.min(F.abs(F.col("there") - F.col("here"))).alias("gap"))
    )
    return (
        collect_aggregates(gaps_df, window=F.ceil(F.percentile("gap", recall)))[
            "window"
        ]
        or 0
    )


def _search_windows(
    points_df: DataFrame,
    positions_df: DataFrame,
    window: int,
    k: int,
    settings: CurveSettings,
) -> DataFrame:
    """Return each query's top ``k`` candidates from every curve page that overlaps its window.

    Queries are batched to limit skew, so a range of the curve shared by many queries is searched by multiple tasks.
    """
    position = F.col("place")
    group_keys = ["curve", "page", "batch"]
    first_page, current_page, last_page = (
        F.floor(F.greatest(position + offset, F.lit(0)) / settings.page_rows)
        for offset in (-window, 0, window)
    )
    query_pages_df = positions_df.where(F.col("role") == QUERY).withColumns(
        {
            "page": F.explode(F.sequence(first_page, last_page)),
            "batch": F.floor(F.col("turn") / settings.batch_rows),
        }
    )
    candidate_pages_df = positions_df.where(F.col("role") == CANDIDATE).withColumn(
        "page", current_page
    )
    candidate_pages_df = candidate_pages_df.join(
        query_pages_df.select(*group_keys).distinct(), ["curve", "page"]
    )

    def search_group(group: pa.Table) -> pa.Table:
        queries, candidates = (
            group.filter(pc.field("role") == role) for role in (QUERY, CANDIDATE)
        )
        position_gaps = np.abs(
            queries["place"].to_numpy()[:, None] - candidates["place"].to_numpy()
        )
        return _find_top_k(queries, candidates, k, position_gaps <= window)

    search_input_df = (
        query_pages_df.unionByName(candidate_pages_df)
        .drop("turn")
        .join(points_df.drop("keys"), ["role", "id"])
    )
    return search_input_df.groupBy(*group_keys).applyInArrow(
        search_group, from_arrow_schema(_PAIR_SCHEMA)
    )


def _rank_top_k(pairs_df: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    deduplicated_df = (
        pairs_df.repartition("query_id")
        .groupBy("query_id", "vec_id")
        .agg(F.min("score").alias("score"))
    )
    return deduplicated_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).where(F.col("rank") <= k)


def _find_top_k(
    queries: pa.Table, candidates: pa.Table, k: int, mask: np.ndarray | bool = True
) -> pa.Table:
    """Return each query's ``k`` nearest candidates among those allowed by ``mask``.

    One matrix multiplication estimates all squared distances. Exact distances are then recomputed for the
    candidates that are within rounding error of the top ``k``.
    """
    if not queries.num_rows or not candidates.num_rows:
        return _PAIR_SCHEMA.empty_table()
    query_vectors = _to_vector_matrix(queries)
    candidate_vectors = _to_vector_matrix(candidates)
    query_ids = queries["id"].to_numpy()
    candidate_ids = candidates["id"].to_numpy()
    mask = mask & (query_ids[:, None] != candidate_ids)
    squared_norms = (candidate_vectors**2).sum(axis=1)
    estimates = np.where(
        mask, squared_norms - 2 * query_vectors @ candidate_vectors.T, np.inf
    )
    kth_index = min(k, len(candidate_ids)) - 1
    cutoffs = np.partition(estimates, kth_index, axis=1)[:, kth_index] + 1e-10 * (
        squared_norms.max() + (query_vectors**2).sum(axis=1)
    )

    results = []
    for query_id, query_vector, shortlist_mask in zip(
        query_ids, query_vectors, mask & (estimates <= cutoffs[:, None])
    ):
        distances = np.sqrt(
            ((candidate_vectors[shortlist_mask] - query_vector) ** 2).sum(axis=1)
        )
        top_indices = np.lexsort((candidate_ids[shortlist_mask], distances))[:k]
        results.append(
            (
                np.full(len(top_indices), query_id),
                candidate_ids[shortlist_mask][top_indices],
                distances[top_indices],
            )
        )
    return pa.table(
        [np.concatenate(column) for column in zip(*results)], schema=_PAIR_SCHEMA
    )


def _to_vector_matrix(batch: pa.Table | pa.RecordBatch) -> np.ndarray:
    return to_matrix(batch["vector"]).astype(np.float64)
