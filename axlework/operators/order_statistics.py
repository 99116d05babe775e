"""Exact quantiles for a small number of large series, without sorting or shuffling their values.

Spark's ``percentile`` collects all distinct values of a column in one task. This module instead builds a
log-scale histogram in one pass, and each further pass subdivides only the buckets that contain a target rank.
Only bucket aggregates are shuffled, and a bucket of identical values resolves immediately. Two passes are
typical; a trillion distinct values need four or five.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Sequence
from dataclasses import dataclass, field
from fractions import Fraction
from itertools import accumulate
from math import ceil, floor
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from axlework.execution import collect_bounded
from axlework.operators.lookup import with_lookup_column

MEDIAN = Fraction(1, 2)
QUARTILES = {"q1": Fraction(1, 4), "median": MEDIAN, "q3": Fraction(3, 4)}

FENCE_FACTOR = 1.5
# Values within this tolerance of a fence are treated as on it, so floating-point error creates no outliers.
FENCE_TOLERANCE = 1e-9

MAX_BUCKETS = 5_000_000

_BUCKETS_PER_E_FOLD = 128
_NUM_SUBDIVISIONS = 8_192
# Small buckets are subdivided finely enough to give each distinct value its own bucket.
_MAX_SUBDIVISIONS = 1 << 50


@dataclass(frozen=True)
class OrderStatistics:
    """Order statistics for ``n`` values and ``missing`` nulls; ``at`` returns the value at a zero-based rank.

    The minimum, maximum and requested quantiles are available. Median imputation and clipping preserve order,
    so the quantiles after those steps can be derived without another pass.
    """

    n: int
    missing: int
    at: Callable[[int], float]

    def quantile(self, probability: Fraction | int) -> float | None:
        """Return the linearly interpolated quantile, or None if there are no values."""
        if self.n == 0:
            return None
        rank = (self.n - 1) * probability
        lower = self.at(floor(rank))
        upper = self.at(ceil(rank))
        return lower if lower == upper else lower + (upper - lower) * float(rank % 1)

    @property
    def median(self) -> float | None:
        return self.quantile(MEDIAN)

    @property
    def quartiles(self) -> dict[str, float | None]:
        return {
            name: self.quantile(probability) for name, probability in QUARTILES.items()
        }

    @property
    def iqr(self) -> float | None:
        return self.quartiles["q3"] - self.quartiles["q1"] if self.n else None

    @property
    def is_constant(self) -> bool:
        return self.n > 0 and self.quantile(0) == self.quantile(1)

    def fences(
        self, factor: float = FENCE_FACTOR
    ) -> tuple[float, float] | tuple[None, None]:
        """Return the Tukey fences, ``q1 - factor * iqr`` and ``q3 + factor * iqr``."""
        if self.n == 0:
            return None, None
        return (
            self.quartiles["q1"] - factor * self.iqr,
            self.quartiles["q3"] + factor * self.iqr,
        )

    def filled(self) -> OrderStatistics:
        """Return the order statistics after imputing nulls with the median."""
        if self.n == 0:
            return self
        median, middle_rank = self.median, self.n // 2

        def value_at(rank: int) -> float:
            if middle_rank <= rank < middle_rank + self.missing:
                return median
            return self.at(rank if rank < middle_rank else rank - self.missing)

        return OrderStatistics(self.n + self.missing, 0, value_at)

    def clipped(self, factor: float = FENCE_FACTOR) -> OrderStatistics:
        """Return the order statistics after clipping values to the fences."""
        lower, upper = self.fences(factor)
        return OrderStatistics(
            self.n, self.missing, lambda rank: min(max(self.at(rank), lower), upper)
        )


def compute_column_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Iterable[Fraction] = tuple(QUARTILES.values()),
) -> dict[str, OrderStatistics]:
    """Compute exact quantiles of numeric columns. ``df`` is scanned several times, so it should be materialized."""
    if not columns:
        return {}
    columns_sql = ", ".join(f"double(`{name}`)" for name in columns)
    stats_by_index = compute_series_quantiles(
        df.selectExpr(f"posexplode(array({columns_sql})) AS (series, value)"),
        probabilities,
    )
    return {
        name: stats_by_index.get(index, _SeriesHistogram().values())
        for index, name in enumerate(columns)
    }


def compute_series_quantiles(
    long_df: DataFrame, probabilities: Iterable[Fraction], weight_sql: str = "1"
) -> dict[Hashable, OrderStatistics]:
    """Compute exact quantiles of the double column ``value`` per non-null ``series``. NaN is treated as missing.

    ``weight_sql`` is a SQL expression for the number of observations each row represents.
    """
    probabilities = list(probabilities)
    lookup_types = (
        dict(long_df.dtypes)["series"],
        "array<struct<low double, high double, size bigint>>",
    )
    long_df = long_df.selectExpr(
        "series", "nanvl(value, NULL) AS value", f"{weight_sql} AS weight"
    )
    histograms: dict[Hashable, _SeriesHistogram] = defaultdict(_SeriesHistogram)

    def update_histograms(df: DataFrame, *bucket_exprs: str) -> None:
        bucket_counts = df.groupBy("series", *map(F.expr, bucket_exprs)).agg(
            F.expr("min(value) AS least"),
            F.expr("max(value) AS most"),
            F.expr("sum(weight) AS n"),
        )
        buckets_by_series = defaultdict(list)
        for series, *bucket_stats in collect_bounded(
            bucket_counts.select("series", "least", "most", "n"), MAX_BUCKETS, "buckets"
        ):
            buckets_by_series[series].append(_Bucket(*bucket_stats))
        for series, buckets in buckets_by_series.items():
            histograms[series].refine(buckets, probabilities)

    update_histograms(
        long_df, "sign(value)", f"floor({_BUCKETS_PER_E_FOLD} * ln(abs(value)))"
    )
    while any(histogram.unsettled for histogram in histograms.values()):
        ranges = [
            (series, [bucket._asdict() for bucket in histogram.unsettled])
            for series, histogram in histograms.items()
        ]
        with_ranges = with_lookup_column(
            long_df, F.col("series"), "ranges", ranges, *lookup_types
        ).selectExpr("*", "inline(ranges)")
        in_range = with_ranges.where("value BETWEEN low AND high")
        update_histograms(
            in_range,
            "low",
            f"floor((value - low) / (high - low) * if(size > {_NUM_SUBDIVISIONS}, {_NUM_SUBDIVISIONS}, {_MAX_SUBDIVISIONS}))",
        )
    return {series: histogram.values() for series, histogram in histograms.items()}


class _Bucket(NamedTuple):
    low: float | None
    high: float | None
    size: int


@dataclass
class _SeriesHistogram:
    """Sorted histogram buckets for one series; ``unsettled`` holds those with an unresolved target rank."""

    missing: int = 0
    buckets: list[_Bucket] = field(default_factory=list)
    starts: list[int] = field(default_factory=lambda: [0])
    unsettled: set[_Bucket] = field(default_factory=set)

    def refine(
        self, sub_buckets: Sequence[_Bucket], probabilities: Sequence[Fraction]
    ) -> None:
        """Replace the unresolved buckets with their sub-buckets."""
        self.missing += sum(bucket.size for bucket in sub_buckets if bucket.low is None)
        resolved = [bucket for bucket in self.buckets if bucket not in self.unsettled]
        self.buckets = sorted(
            resolved + [bucket for bucket in sub_buckets if bucket.low is not None]
        )
        self.starts = [0, *accumulate(bucket.size for bucket in self.buckets)]
        self.unsettled = {
            bucket
            for bucket, value in map(self._locate, self._wanted(probabilities))
            if value is None
        }

    def values(self) -> OrderStatistics:
        def value_at(rank: int) -> float:
            _, value = self._locate(rank)
            if value is None:
                raise ValueError("This quantile was not among the shares asked for.")
            return value

        return OrderStatistics(self.starts[-1], self.missing, value_at)

    def _wanted(self, probabilities: Sequence[Fraction]) -> set[int]:
        """Return the ranks needed to interpolate each quantile, both before and after median imputation."""
        n = self.starts[-1]
        positions = [
            (size - 1) * probability
            for size in (n, n + self.missing)
            for probability in (*probabilities, MEDIAN)
        ]
        ranks = {
            round_fn(position) - shift
            for position in positions
            for round_fn in (floor, ceil)
            for shift in (0, self.missing)
        }
        return {rank for rank in ranks if 0 <= rank < n}

    def _locate(self, rank: int) -> tuple[_Bucket, float | None]:
        """Return the bucket containing ``rank``, and its value if the bucket's bounds determine it, else None."""
        index = bisect_right(self.starts, rank) - 1
        bucket = self.buckets[index]
        offset = rank - self.starts[index]
        if offset == 0 or bucket.low == bucket.high:
            return bucket, bucket.low
        return bucket, bucket.high if offset == bucket.size - 1 else None
