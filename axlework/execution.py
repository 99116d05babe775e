"""Execution helpers: shared scratch storage, checkpointing and size checks."""

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar
from urllib.parse import urlparse

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from axlework.errors import DataError
from axlework.limits import BROADCAST_ROWS
from axlework.sources import filesystem

T = TypeVar("T")

# Maximum row count for a report that is collected to the driver or written as a single document.
MAX_REPORT_ROWS = 10_000

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_BYTES = 2 << 20

_scratch_dir_lock = threading.Lock()
# Thread-local Spark property, inherited by the worker threads of ``run_concurrently``.
_SCRATCH_DIR_KEY = "spark.axlework.scratchFolder"


def get_scratch_dir(spark: SparkSession) -> str:
    """Return the directory for checkpoints and scratch tables, which is shared by all executors.

    It is located under ``spark.checkpoint.dir``. Only local sessions may leave that unset, in which case
    a temporary directory is created and deleted on process exit.
    """
    sc = spark.sparkContext
    with _scratch_dir_lock:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        current_dir = sc.getCheckpointDir()
        if configured_dir and urlparse(configured_dir).path.strip("./") not in (
            current_dir or ""
        ):
            sc.setCheckpointDir(configured_dir)
        elif current_dir is None:
            sc.setCheckpointDir(configured_dir or _create_local_scratch_dir(sc.master))
        return sc.getCheckpointDir()


def _create_local_scratch_dir(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    temp_dir = tempfile.mkdtemp(prefix="axlework-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path in the scratch directory."""
    scratch_dir = spark.sparkContext.getLocalProperty(
        _SCRATCH_DIR_KEY
    ) or get_scratch_dir(spark)
    return f"{scratch_dir}/{name}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Store scratch tables created inside the block in a new directory, and delete it on exit.

    Results that have not been written out by then can no longer be read.
    """
    sc = spark.sparkContext
    previous_dir = sc.getLocalProperty(_SCRATCH_DIR_KEY)
    scope_dir = new_scratch_path(spark, "scope")
    sc.setLocalProperty(_SCRATCH_DIR_KEY, scope_dir)
    try:
        yield
    finally:
        sc.setLocalProperty(_SCRATCH_DIR_KEY, previous_dir)
        filesystem.remove_temp_directory(spark, scope_dir)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the scratch directory and read them back, so the result survives executor loss.

    The data is stored as Parquet, so later scans benefit from column pruning, counts are nearly free,
    and joins are planned with accurate size statistics.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "rows")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows``. Unlike ``materialize``, this preserves partitioning and order within partitions."""
    get_scratch_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_and_count(rows: DataFrame) -> tuple[DataFrame, int]:
    materialized_df = materialize(rows)
    return materialized_df, materialized_df.count()


def collect_aggregates(rows: DataFrame, /, **aggregates: Column) -> dict:
    """Compute named global aggregates in a single pass and return them as a dict.

    An ``Observation`` could collect them during another action, but in Spark 4.1 using one makes the session
    unserializable, which breaks scoring with any newly fitted logistic regression model.
    """
    return (
        rows.agg(*(aggregate.alias(name) for name, aggregate in aggregates.items()))
        .first()
        .asDict()
    )


def broadcast_if_small(rows: DataFrame, count: int | None = None) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if it is small enough, otherwise a sort-merge join hint.

    If ``count`` is not given, the DataFrame is materialized and counted.
    """
    if count is None:
        rows, count = materialize_and_count(rows)
    if count <= BROADCAST_ROWS.get(rows.sparkSession):
        return F.broadcast(rows)
    return rows.hint("merge")


def find_oversized_groups(
    rows: DataFrame, keys: Sequence[str], limit: int
) -> DataFrame | None:
    """Return the ``keys`` and ``count`` of groups over ``limit`` rows, with a join hint, or None if there are none."""
    spark = rows.sparkSession
    oversized_df = rows.groupBy(*keys).count().where(F.col("count") > limit)
    collected = oversized_df.limit(BROADCAST_ROWS.get(spark) + 1).toArrow()
    if collected.num_rows > BROADCAST_ROWS.get(spark):
        return materialize(oversized_df).hint("merge")
    return F.broadcast(spark.createDataFrame(collected)) if collected.num_rows else None


def collect_bounded(rows: DataFrame, limit: int, description: str) -> list[tuple]:
    """Collect a small DataFrame as tuples.

    To protect driver memory, raise ``DataError`` if a non-local DataFrame has more than ``limit`` rows.
    """
    if rows.isLocal():
        return list(map(tuple, rows.collect()))
    collected = rows.limit(limit + 1).toArrow()
    if collected.num_rows > limit:
        raise DataError(f"Found more than {limit:,} {description}.")
    return list(zip(*(column.to_pylist() for column in collected.columns)))


def create_local_df(
    spark: SparkSession, records: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local records, using Arrow to avoid running Python tasks."""
    struct_type = StructType.fromDDL(schema)
    record_dicts = [
        dict(zip(struct_type.names, record, strict=True)) for record in records
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(record_dicts, to_arrow_schema(struct_type)), struct_type
    )


def to_local_df(report_df: DataFrame) -> DataFrame:
    """Collect a small report into a local relation, so that reusing it does not trigger a Spark job."""
    records = collect_bounded(report_df, MAX_REPORT_ROWS, "report rows")
    return create_local_df(
        report_df.sparkSession, records, report_df.schema.toNullable().toDDL()
    )


def ensure_parallelism(rows: DataFrame, id_column: str) -> DataFrame:
    """Repartition a batch DataFrame that has few partitions, so that expensive row-wise work uses all cores."""
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    if rows.isStreaming or rows.rdd.getNumPartitions() * 3 > num_cores:
        return rows
    return rows.repartition(num_cores, id_column)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 2 MB for the rest of the session, unless a size is already configured.

    A Python worker holds several copies of a batch, so Spark's default exhausts its memory on wide rows like images.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, _ARROW_BATCH_BYTES)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for a shuffle before CPU-heavy work, which AQE must not coalesce by size."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]], max_workers: int = 8
) -> list[T]:
    """Run independent Spark actions in a thread pool and return their results in order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
