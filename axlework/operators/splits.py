"""Reproducible splits and folds of exact sizes.

Rows are ordered by a hash of their id and divided into consecutive parts. This does not sort or
shuffle the table: a few counting passes over the ids find the boundary hashes between parts, and
each row is then assigned by comparing its hash with those boundaries.
"""

from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from fractions import Fraction
from itertools import accumulate
from math import ceil
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from axlework.errors import DataError
from axlework.execution import collect_bounded, materialize
from axlework.functions.hashing import SEED, seeded_hash_key
from axlework.functions.planning import evaluate_once
from axlework.operators.distribution import quantile_bucket
from axlework.operators.order_statistics import compute_column_quantiles

DEFAULT_HOLDOUT_FRACTION = Fraction(1, 5)

_STRATUM_DIGITS = 3
_KEY_LENGTH = _STRATUM_DIGITS + 32
_DIGITS_PER_PASS = 3
_PREFIXES_PER_PASS = 16**_DIGITS_PER_PASS

PartSizesFn = Callable[[dict[int, int]], dict[int, list[int]]]


@dataclass(frozen=True)
class Split:
    """Rows with a ``split`` column, plus ``fold`` if requested. ``sizes`` holds the row count of each split."""

    rows: DataFrame
    sizes: Mapping[str, int]

    def side(self, name: str) -> DataFrame:
        return self.rows.where(F.col("split") == name)

    def stored(self) -> Self:
        """Return a materialized copy, so that a training job does not rehash every id on each pass."""
        return replace(self, rows=materialize(self.rows))


class _KeyPosition(NamedTuple):
    """The position of a key: index ``offset`` among the ``size`` sorted keys that start with ``prefix``."""

    prefix: str
    offset: int
    size: int


def allocate_proportionally(total: int, counts: Mapping[int, int]) -> dict[int, int]:
    """Allocate ``total`` in proportion to ``counts`` by the largest remainder method; ties go to the earlier entry."""
    total_count = sum(counts.values()) or 1
    allocations = {
        stratum: total * count // total_count for stratum, count in counts.items()
    }
    by_remainder = sorted(
        counts, key=lambda stratum: -(total * counts[stratum] % total_count)
    )
    for stratum in by_remainder[: total - sum(allocations.values())]:
        allocations[stratum] += 1
    return allocations


def split_holdout(
    df: DataFrame,
    id_column: str,
    fraction: Fraction = DEFAULT_HOLDOUT_FRACTION,
    stratum: str | None = None,
    folds: int = 1,
    name: str = "test",
    seed: int = SEED,
) -> Split:
    """Hold out ``ceil(fraction * n)`` rows as ``name``, stratified by ``stratum``, and label the rest 'train'.

    If ``folds`` is greater than one, the training rows also get a ``fold``. Fold sizes differ by at most one,
    with the larger folds first.
    """

    def compute_part_sizes(counts: dict[int, int]) -> dict[int, list[int]]:
        holdout_counts = allocate_proportionally(
            ceil(fraction * sum(counts.values())), dict(reversed(counts.items()))
        )
        sizes, n_assigned = {}, 0
        for stratum_id, count in counts.items():
            n_train = count - holdout_counts[stratum_id]
            sizes[stratum_id] = [
                holdout_counts[stratum_id],
                *(
                    len(range((fold - n_assigned) % folds, n_train, folds))
                    for fold in range(folds)
                ),
            ]
            n_assigned += n_train
        return sizes

    assigned_df, sizes = _assign_parts(df, id_column, stratum, compute_part_sizes, seed)
    columns = {"split": F.when(F.col("_part") == 0, name).otherwise("train")}
    if folds > 1:
        columns["fold"] = F.expr("nullif(_part, 0) - 1")
    return Split(
        assigned_df.withColumns(columns).drop("_part"),
        {"train": sizes.total() - sizes[0], name: sizes[0]},
    )


def split_train_validation_test(
    df: DataFrame,
    id_column: str,
    stratum: str,
    fraction: Fraction = DEFAULT_HOLDOUT_FRACTION,
    seed: int = SEED,
) -> Split:
    """Hold out a stratified sample of ``ceil(fraction * n)`` rows and split it evenly into 'test' and 'validation'."""
    split_names = ["test", "validation", "train"]

    def compute_part_sizes(counts: dict[int, int]) -> dict[int, list[int]]:
        holdout_counts = allocate_proportionally(
            ceil(fraction * sum(counts.values())), counts
        )
        test_counts = allocate_proportionally(
            ceil(Fraction(sum(holdout_counts.values()), 2)), holdout_counts
        )
        return {
            stratum_id: [
                test_counts[stratum_id],
                holdout_counts[stratum_id] - test_counts[stratum_id],
                counts[stratum_id] - holdout_counts[stratum_id],
            ]
            for stratum_id in counts
        }

    assigned_df, sizes = _assign_parts(df, id_column, stratum, compute_part_sizes, seed)
    split_df = assigned_df.withColumn("split", F.get(F.lit(split_names), "_part")).drop(
        "_part"
    )
    return Split(split_df, {name: sizes[part] for part, name in enumerate(split_names)})


def with_quantile_strata(df: DataFrame, target: str, num_strata: int) -> DataFrame:
    """Add ``stratum``, the quantile bucket of a numeric target, for use in stratified splits."""
    probabilities = [Fraction(i, num_strata) for i in range(num_strata + 1)]
    quantiles = compute_column_quantiles(df, [target], probabilities)[target]
    edges = F.lit(
        sorted(set(map(quantiles.quantile, probabilities))) if quantiles.n else [0.0]
    )
    return df.withColumn("stratum", quantile_bucket(F.col(target), edges, num_strata))


def is_held_out(id_column: str, fraction: float, seed: int = SEED) -> Column:
    """Return a predicate that holds out each row with probability ``fraction``, independently of other rows."""
    return (
        F.conv(F.substring(seeded_hash_key(id_column, seed=seed), 1, 8), 16, 10).cast(
            "long"
        )
        < fraction * 16**8
    )


def find_split_overlap(
    df: DataFrame, key_columns: Sequence[str], id_column: str, is_test: Column
) -> DataFrame:
    """Return one row for each value of ``key_columns`` that occurs in both the train and test sets."""
    grouped = df.withColumn("_test", is_test).groupBy(*key_columns)
    return grouped.agg(
        F.min(id_column).alias(f"first_{id_column}"),
        F.expr("count_if(NOT _test) AS train_rows"),
        F.expr("count_if(_test) AS test_rows"),
    ).where("train_rows > 0 AND test_rows > 0")


def require_disjoint(split: Split, id_column: str) -> None:
    overlap = find_split_overlap(
        split.rows, [id_column], id_column, F.col("split") != "train"
    ).first()
    if overlap:
        raise DataError(
            f"{id_column} {overlap[id_column]} is on both sides of the split."
        )


def _assign_parts(
    df: DataFrame,
    id_column: str,
    stratum: str | None,
    part_sizes_fn: PartSizesFn,
    seed: int,
) -> tuple[DataFrame, Counter]:
    """Add ``_part`` and count the rows in each part. Ids must be unique, and strata must be integers from 0 to 999."""
    stratum_col = F.col(stratum).cast("int") if stratum else F.lit(0)
    key = F.concat(
        F.lpad(stratum_col.cast("string"), _STRATUM_DIGITS, "0"),
        seeded_hash_key(id_column, seed=seed),
    )
    keyed_df = df.withColumn("_key", key)

    prefix_counts = _count_prefixes(
        keyed_df, _STRATUM_DIGITS + 2, 10**_STRATUM_DIGITS * 16**2
    )
    stratum_counts: dict[int, int] = defaultdict(int)
    for prefix, count in prefix_counts:
        stratum_counts[int(prefix[:_STRATUM_DIGITS])] += count
    sizes_by_stratum = part_sizes_fn(stratum_counts)
    runs = [
        (part, size)
        for stratum_id in stratum_counts
        for part, size in enumerate(sizes_by_stratum[stratum_id])
        if size
    ]

    end_offsets = accumulate(size for _, size in runs)
    boundary_keys = _resolve_boundary_keys(
        keyed_df, [_locate_prefix(prefix_counts, end - 1) for end in end_offsets]
    )
    sizes: Counter = Counter()
    for part, size in runs:
        sizes[part] += size
    lookup_sql = (
        _binary_search_sql(boundary_keys, [part for part, _ in runs]) if runs else "0"
    )
    return (
        keyed_df.withColumn("_part", evaluate_once(F.expr(lookup_sql))).drop("_key"),
        sizes,
    )


def _count_prefixes(
    keyed_df: DataFrame, prefix_length: int, max_rows: int
) -> list[tuple[str, int]]:
    counts = keyed_df.groupBy(F.substring("_key", 1, prefix_length)).count()
    return sorted(map(tuple, collect_bounded(counts, max_rows, "hash prefixes")))


def _locate_prefix(prefix_counts: list[tuple[str, int]], offset: int) -> _KeyPosition:
    end_offsets = list(accumulate(count for _, count in prefix_counts))
    index = bisect_right(end_offsets, offset)
    prefix, count = prefix_counts[index]
    return _KeyPosition(prefix, offset - (end_offsets[index] - count), count)


def _resolve_boundary_keys(
    keyed_df: DataFrame, positions: list[_KeyPosition]
) -> list[str]:
    """Extend all prefixes, one counting pass at a time, until each is a full key."""
    while positions and (prefix_length := len(positions[0].prefix)) < _KEY_LENGTH:
        fits_in_one_pass = (
            max(position.size for position in positions) <= _PREFIXES_PER_PASS
        )
        next_length = (
            _KEY_LENGTH if fits_in_one_pass else prefix_length + _DIGITS_PER_PASS
        )
        candidates = keyed_df.where(
            F.substring("_key", 1, prefix_length).isin(
                *{position.prefix for position in positions}
            )
        )
        children = defaultdict(list)
        for prefix, count in _count_prefixes(
            candidates, next_length, len(positions) * _PREFIXES_PER_PASS
        ):
            children[prefix[:prefix_length]].append((prefix, count))
        positions = [
            _locate_prefix(children[position.prefix], position.offset)
            for position in positions
        ]
    return [position.prefix for position in positions]


def _binary_search_sql(boundary_keys: list[str], parts: list[int]) -> str:
    """Build SQL that maps ``_key`` to its part by binary search over the parts' inclusive upper bounds."""
    if len(parts) == 1:
        return str(parts[0])
    mid = len(parts) // 2
    lower = _binary_search_sql(boundary_keys[:mid], parts[:mid])
    upper = _binary_search_sql(boundary_keys[mid:], parts[mid:])
    return f"if(_key <= '{boundary_keys[mid - 1]}', {lower}, {upper})"
