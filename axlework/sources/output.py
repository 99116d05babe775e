"""Versioned output directories for the tables, reports and models that jobs write.

Each run writes to a new directory under the output location and, on success, records that directory
in the ``CURRENT`` pointer file. A rerun therefore supersedes the previous outputs atomically, a failed
run leaves them unchanged, and no job deletes the output of an earlier run.
"""

import json
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from axlework.execution import (
    MAX_REPORT_ROWS,
    collect_bounded,
    run_concurrently,
    materialize,
    new_scratch_path,
)
from axlework.sources import filesystem

CURRENT_RUN_FILE = "CURRENT"

# Values of the ``verdict`` partition column written by ``RunOutput.screened_table``.
ACCEPTED = "accepted"
QUARANTINED = "quarantined"

_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


@dataclass(frozen=True)
class RunOutput:
    """Writer for the output directory of a single run."""

    spark: SparkSession
    location: str
    run_id: str

    def path(self, name: str) -> str:
        return f"{self.location}/{self.run_id}/{name}"

    def table(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a Parquet table and read it back, so downstream steps do not recompute it."""
        df.write.partitionBy(*partition_by).parquet(self.path(name))
        return (
            self.spark.read.schema(df.schema)
            .parquet(self.path(name))
            .select(*map(_quote_identifier, df.columns))
        )

    def screened_table(self, name: str, df: DataFrame, verdict: Column) -> DataFrame:
        """Write a table partitioned by ``verdict``, so accepted and quarantined rows are written in a single pass."""
        return self.table(
            name, df.withColumn("verdict", verdict), partition_by=["verdict"]
        )

    def csv(self, name: str, df: DataFrame) -> None:
        """Write CSV files with a header row, serialising nested columns as JSON strings."""
        nested_columns = [
            field.name
            for field in df.schema
            if not isinstance(field.dataType, AtomicType)
        ]
        flat_df = df.withColumns(
            {column: F.to_json(_quote_identifier(column)) for column in nested_columns}
        )
        flat_df.write.options(**_CSV_OPTIONS).csv(self.path(f"{name}.csv"))

    def csvs(self, reports: Mapping[str, Callable[[], DataFrame]]) -> None:
        """Build and write independent CSV reports concurrently."""
        run_concurrently(
            self.spark,
            [lambda name=name: self.csv(name, reports[name]()) for name in reports],
        )

    def report(self, name: str, df: DataFrame) -> DataFrame:
        """Materialize ``df``, write it as CSV and return it for reuse."""
        materialized_df = materialize(df)
        self.csv(name, materialized_df)
        return materialized_df

    def json_lines(self, name: str, df: DataFrame) -> None:
        df.write.json(self.path(f"{name}.jsonl"))

    def json(self, name: str, document: Mapping) -> None:
        """Write a single JSON document. Small DataFrames inside it are collected into lists of objects."""
        text = json.dumps(
            document, indent=2, ensure_ascii=False, default=_to_json_value
        )
        filesystem.write_text(self.spark, self.path(f"{name}.json"), text + "\n")


@contextmanager
def job_output(spark: SparkSession, location: str | None) -> Iterator[RunOutput]:
    """Yield a new run output under ``location`` (or the shared scratch directory) and publish it on success."""
    run_id = f"run-{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"
    output = RunOutput(spark, location or new_scratch_path(spark, "output"), run_id)
    yield output
    filesystem.write_text_atomic(spark, f"{output.location}/{CURRENT_RUN_FILE}", run_id)


def get_current_run_path(spark: SparkSession, location: str) -> str | None:
    """Return the directory of the latest successful run under ``location``, or None if there is none."""
    pointer_path = f"{location}/{CURRENT_RUN_FILE}"
    return (
        f"{location}/{filesystem.read_text(spark, pointer_path)}"
        if filesystem.exists(spark, pointer_path)
        else None
    )


def _quote_identifier(column: str) -> str:
    return "`" + column.replace("`", "``") + "`"


def _to_json_value(value: object) -> object:
    if isinstance(value, DataFrame):
        return [
            dict(zip(value.columns, row))
            for row in collect_bounded(value, MAX_REPORT_ROWS, "report rows")
        ]
    if isinstance(value, datetime):
        return value.isoformat()
    raise TypeError(f"Cannot write {type(value).__name__} as JSON.")
