"""A Parquet table with exactly-once appends and upserts from micro-batches."""

import re
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import partial, reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from axlework.execution import (
    broadcast_if_small,
    run_concurrently,
    create_local_df,
    materialize,
)
from axlework.operators.ranking import top_k_per_group
from axlework.sources import filesystem

_MAX_KEY_RANGES = 32
_COMMIT_MARKER = "_COMMITTED"
_COMMIT_PATH_PATTERN = re.compile(
    rf"(.*/tier([0-9]+)-([0-9]+)-[0-9a-f]+)/{_COMMIT_MARKER}"
)


class _Segment(NamedTuple):
    batch_id: int
    tier: int
    folder: str


MergeFunction = Callable[[DataFrame], DataFrame]


def keep_all(versions: DataFrame) -> DataFrame:
    return versions


def merge_latest_by(key_columns: Sequence[str]) -> MergeFunction:
    """Return a merge function that keeps the row from the latest batch for each key."""
    return lambda versions: top_k_per_group(
        versions, key_columns, [F.desc("_batch")], 1, "_age"
    ).drop("_age")


def filter_by_batch_keys(
    batch_df: DataFrame, key: str, *tables: DataFrame
) -> list[DataFrame]:
    """Filter each table to the rows whose ``key`` occurs in ``batch_df``, and materialize the results.

    A few narrow range predicates around those keys are pushed down to the scans, so an isolated late row adds
    one file to the scan rather than every file between its key and the most recent ones.
    """
    keys_df = materialize(batch_df.select(key).distinct())
    n_keys, min_key, max_key = keys_df.agg(F.count(key), F.min(key), F.max(key)).first()
    bucket = F.width_bucket(key, F.lit(min_key), F.lit(max_key), _MAX_KEY_RANGES)
    key_ranges = keys_df.groupBy(bucket).agg(F.min(key), F.max(key)).collect()
    range_predicate = reduce(
        or_,
        (F.col(key).between(lower, upper) for _, lower, upper in key_ranges),
        F.lit(False),
    )
    filtered_dfs = [
        table.where(range_predicate).join(
            broadcast_if_small(keys_df, n_keys), key, "left_semi"
        )
        for table in tables
    ]
    return run_concurrently(
        batch_df.sparkSession, [partial(materialize, df) for df in filtered_dfs]
    )


@dataclass(frozen=True)
class BatchTable:
    """A merge-on-read table. Each batch writes one segment of changed rows, so its cost is independent of table size.

    Reads apply ``merge`` to the rows of all batches. A segment is a directory that becomes visible once its commit
    marker is written; replaying a committed batch is a no-op. Whenever a tier accumulates ``compact_every`` segments,
    they are compacted into one segment of the next tier, so write amplification and the number of live segments are
    logarithmic in the number of batches. Rows are range-clustered by ``cluster_by``, which lets key lookups skip
    most files.

    Segments written by this run are deleted one compaction after being superseded; those of earlier runs are retained.
    """

    spark: SparkSession
    location: str
    schema: StructType
    merge: MergeFunction = keep_all
    compact_every: int = 16
    cluster_by: str | None = None
    _written: set[str] = field(default_factory=set, init=False)

    def commit(self, changes_df: DataFrame, batch_id: int) -> None:
        segments = self._live_parts()
        if segments and segments[-1].batch_id >= batch_id:
            return
        df = changes_df.select(*self.schema.names).withColumn(
            "_batch", F.lit(batch_id).cast("long")
        )
        tier = 0
        n_retained = len(segments)
        max_per_tier = self.compact_every - 1
        while (
            n_retained >= max_per_tier
            and segments[n_retained - max_per_tier].tier == tier
        ):
            tier = tier + 1
            n_retained = n_retained - max_per_tier
        if tier:
            df = self.merge(df.unionByName(self._scan(segments[n_retained:])))
            self._remove_replaced(segments)
        if self.cluster_by:
            df = (
                df.repartitionByRange(self.cluster_by) if tier else df
            ).sortWithinPartitions(self.cluster_by)
        segment_dir = filesystem.qualify_path(
            self.spark, f"{self.location}/tier{tier}-{batch_id:010d}-{uuid.uuid4().hex}"
        )
        df.write.parquet(segment_dir)
        filesystem.write_text(self.spark, f"{segment_dir}/{_COMMIT_MARKER}", "")
        self._written.add(segment_dir)

    def commit_new(self, deduplicated_df: DataFrame, batch_id: int) -> None:
        """Insert only the rows whose ``cluster_by`` key was not committed by any earlier batch, however old."""
        batch_df = materialize(deduplicated_df)
        (existing_keys_df,) = filter_by_batch_keys(
            batch_df, self.cluster_by, self.read().select(self.cluster_by)
        )
        self.commit(
            batch_df.join(existing_keys_df, self.cluster_by, "left_anti"), batch_id
        )

    def read(self) -> DataFrame:
        segments = self._live_parts()
        if not segments:
            return create_local_df(self.spark, [], self.schema.toDDL())
        return (
            self.merge(self._scan(segments))
            if len(segments) > 1
            else self._scan(segments)
        ).drop("_batch")

    def changes_of(self, batch_id: int) -> DataFrame:
        """Return the rows committed by ``batch_id``, which must be the latest batch."""
        return (
            self._scan(self._live_parts()[-1:])
            .where(F.col("_batch") == batch_id)
            .drop("_batch")
        )

    def _live_parts(self) -> list[_Segment]:
        marker_matches = map(
            _COMMIT_PATH_PATTERN.fullmatch,
            filesystem.glob_paths(self.spark, f"{self.location}/*/{_COMMIT_MARKER}"),
        )
        live_segments: list[_Segment] = []
        for segment in sorted(
            _Segment(int(match[3]), int(match[2]), match[1])
            for match in marker_matches
            if match
        ):
            live_segments = [
                *(earlier for earlier in live_segments if earlier.tier >= segment.tier),
                segment,
            ]
        return live_segments

    def _remove_replaced(self, live_segments: Sequence[_Segment]) -> None:
        for segment_dir in self._written.difference(
            segment.folder for segment in live_segments
        ):
            filesystem.remove_temp_directory(self.spark, segment_dir)
            self._written.remove(segment_dir)

    def _scan(self, segments: Sequence[_Segment]) -> DataFrame:
        storage_schema = StructType([*self.schema, StructField("_batch", LongType())])
        return self.spark.read.schema(storage_schema).parquet(
            *(segment.folder for segment in segments)
        )
