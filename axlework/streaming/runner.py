"""Read a table as a file stream and run a streaming query until all available input is processed."""

import math
import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from axlework.execution import new_scratch_path, scratch_scope
from axlework.sources import filesystem
from axlework.sources.tables import SCHEMAS, Source, load, table_path

# Target number of micro-batches for a backlog; more are used if the per-batch file limit is reached.
BACKLOG_BATCHES = 3
MAX_FILES_PER_BATCH = 1_000

_ROWS_PER_PARTITION_BLOCK = 16


@dataclass(frozen=True)
class StreamJob:
    """A streaming job and the directory that persists its checkpoint and tables between runs."""

    spark: SparkSession
    location: str

    @classmethod
    def at(cls, spark: SparkSession, output: str | None) -> Self:
        return cls(spark, output or new_scratch_path(spark, "stream"))

    def path(self, name: str) -> str:
        return f"{self.location}/{name}"

    def arrivals(self, source: Source, table: str) -> DataFrame:
        """Read ``table`` as a streaming DataFrame with its declared schema.

        A directory of Parquet files is monitored in place, and a streaming DataFrame is returned unchanged. A
        single file or a batch DataFrame is a bounded source and is replayed once, in several micro-batches.
        """
        if isinstance(source, Mapping) and source[table].isStreaming:
            return source[table]
        if isinstance(source, Mapping) or not filesystem.is_directory(
            self.spark, table_path(source, table)
        ):
            input_dir = self._deal_into_files(load(self.spark, source, table))
        else:
            input_dir = table_path(source, table)
        files = (
            self.spark.read.schema(SCHEMAS[table])
            .parquet(input_dir, recursiveFileLookup=True)
            .inputFiles()
        )
        files_per_batch = min(
            max(math.ceil(len(files) / BACKLOG_BATCHES), 1), MAX_FILES_PER_BATCH
        )
        reader = self.spark.readStream.schema(SCHEMAS[table])
        return reader.options(
            maxFilesPerTrigger=files_per_batch, recursiveFileLookup=True
        ).parquet(input_dir)

    def for_each_batch(
        self, stream_df: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> None:
        """Run ``process_batch`` on all new input since the last checkpoint; it must be idempotent per batch ID.

        Scratch tables are released at the end of each micro-batch.
        """

        def process_in_scratch_scope(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.spark):
                process_batch(batch_df, batch_id)

        writer = stream_df.writeStream.foreachBatch(process_in_scratch_scope).option(
            "checkpointLocation", self.path("checkpoint")
        )
        writer.trigger(availableNow=True).start().awaitTermination()

    def _deal_into_files(self, df: DataFrame) -> str:
        success_markers = filesystem.glob_paths(
            self.spark, self.path("replay-*/_SUCCESS")
        )
        if success_markers:
            return success_markers[0].removesuffix("/_SUCCESS")
        replay_dir = filesystem.qualify_path(
            self.spark, self.path(f"replay-{uuid.uuid4().hex}")
        )
        partition_expr = F.expr(
            f"monotonically_increasing_id() DIV {_ROWS_PER_PARTITION_BLOCK} % {BACKLOG_BATCHES}"
        )
        df.withColumn("delivery", partition_expr).write.partitionBy("delivery").parquet(
            replay_dir
        )
        return replay_dir
