"""Encoded training examples, the input to learners."""

import math
import threading
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple, TypeVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from axlework.errors import DataError
from axlework.execution import checkpoint
from axlework.ml.features import FeatureLayout

T = TypeVar("T")

_MAX_ROWS_PER_PARTITION = 200_000
_MAX_UNDERFILLED_PARTITIONS = 12


class LabelStats(NamedTuple):
    """The count and range of the training labels."""

    n: int
    low: float
    high: float


def compute_label_stats(df: DataFrame, label: Column) -> LabelStats:
    return LabelStats(*df.agg(F.count(label), F.min(label), F.max(label)).first())


def choose_partition_count(num_rows: int, single_partition_rows: int) -> int:
    """Return the number of partitions for training tree models on ``num_rows`` rows.

    Every partition sends statistics for every tree node, so the count grows with the square root of the row count up
    to 12, and beyond that only when those partitions are full.
    """
    underfilled_partitions = min(
        math.sqrt(num_rows / single_partition_rows), _MAX_UNDERFILLED_PARTITIONS
    )
    return math.ceil(max(underfilled_partitions, num_rows / _MAX_ROWS_PER_PARTITION))


@dataclass
class Examples:
    """Training ``rows`` with a unique ``id``, ``features``, ``label`` and ``weight``; sparse features have a ``layout``."""

    rows: DataFrame
    labels: LabelStats
    layout: FeatureLayout | None = None

    def __post_init__(self) -> None:
        if self.labels.n == 0:
            raise DataError("There are no rows to learn from.")
        self._summaries, self._lock = {}, threading.Lock()

    def summary(self, summarize: Callable[["Examples"], T]) -> T:
        """Return ``summarize(self)``, computed once and cached for all learners. Thread-safe."""
        with self._lock:
            if summarize not in self._summaries:
                self._summaries[summarize] = summarize(self)
            return self._summaries[summarize]

    def dealt_vectors(self, single_partition_rows: int) -> DataFrame:
        """Return the examples as checkpointed Spark ML vectors, in one partition up to ``single_partition_rows`` rows.

        Spark ML sampling depends on partitioning and row order. Both are derived from the ids alone, so a rerun
        produces the same trees regardless of the table's physical layout.
        """
        num_partitions = choose_partition_count(self.labels.n, single_partition_rows)
        return checkpoint(
            self.layout.transform(
                self.rows.repartition(num_partitions, "id").sortWithinPartitions("id")
            )
        )
