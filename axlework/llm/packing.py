"""Pack document pieces into training sequences using large-item matching followed by best-fit decreasing.

Pieces of equal length are interchangeable, so the packing is planned once for the whole corpus from a histogram of
piece lengths. The plan size depends only on the capacity. Spark then ranks the pieces within each length and joins
them to the plan, which packs exactly as tightly as running the algorithm on a single machine.
"""

from bisect import bisect_left, bisect_right, insort
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from axlework.errors import DataError
from axlework.execution import (
    broadcast_if_small,
    collect_bounded,
    create_local_df,
    materialize,
)
from axlework.functions.hashing import SEED
from axlework.operators.ordering import OrderedRows


class SequenceRange(NamedTuple):
    """``count`` sequences with consecutive ids starting at ``first``, each with ``gap`` tokens of free capacity."""

    gap: int
    first: int
    count: int


class Placement(NamedTuple):
    """Assignment of same-length pieces ranked in ``[first_rank, end_rank)`` to sequences, ``each`` per sequence."""

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    each: int
    offset: int


class PackingPlan:
    """Bin-packing plan computed from a histogram of piece lengths."""

    def __init__(self, histogram: Mapping[int, int], capacity: int):
        self.placements: list[Placement] = []
        self.sequence_count = 0
        self._capacity = capacity
        self._left = dict(histogram)
        self._open: list[SequenceRange] = []
        self._match_large()
        for length in sorted(self._left, reverse=True):
            self._best_fit(length)

    def _match_large(self) -> None:
        """Repeatedly pair the longest large piece with the longest other large piece that fits in its sequence.

        A piece is large if it exceeds a third of the capacity, so three never fit together. This greedy matching
        minimises the number of unpaired pieces.
        """
        large_lengths = sorted(
            length for length in self._left if 3 * length > self._capacity
        )
        while large_lengths:
            longest = large_lengths[-1]
            max_partner_length = min(
                self._capacity - longest,
                longest if self._left[longest] > 1 else longest - 1,
            )
            num_candidates = bisect_right(large_lengths, max_partner_length)
            lengths = (
                [longest, large_lengths[num_candidates - 1]]
                if num_candidates
                else [longest]
            )
            sequences = self._new(
                min(self._left[length] // lengths.count(length) for length in lengths)
            )
            for length in lengths:
                sequences = self._put(sequences, length, each=1)
                if not self._left[length]:
                    del large_lengths[bisect_left(large_lengths, length)]
            insort(self._open, sequences)

    def _best_fit(self, length: int) -> None:
        """Place each piece in the smallest gap that fits it. That gap stays the best fit until it is too small."""
        while remaining := self._left[length]:
            best_index = bisect_left(self._open, (length,))
            best = self._open.pop(best_index) if best_index < len(self._open) else None
            each = min((best.gap if best else self._capacity) // length, remaining)
            used = (
                best._replace(count=min(best.count, remaining // each))
                if best
                else self._new(remaining // each)
            )
            if best and used.count < best.count:
                insort(
                    self._open,
                    SequenceRange(
                        best.gap, best.first + used.count, best.count - used.count
                    ),
                )
            insort(self._open, self._put(used, length, each))

    def _new(self, count: int) -> SequenceRange:
        self.sequence_count += count
        return SequenceRange(self._capacity, self.sequence_count - count, count)

    def _put(self, sequences: SequenceRange, length: int, each: int) -> SequenceRange:
        end_rank = self._left[length]
        self._left[length] -= each * sequences.count
        offset = self._capacity - sequences.gap
        self.placements.append(
            Placement(
                length, self._left[length], end_rank, sequences.first, each, offset
            )
        )
        return sequences._replace(gap=sequences.gap - each * length)


def pack_pieces(pieces: DataFrame, capacity: int, seed: int = SEED) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to a DataFrame of pieces with ``doc_id``, ``piece`` and ``length``.

    Sequences are numbered from 0 and filled contiguously from offset 0. Pieces of equal length are assigned in
    a seeded random order, and duplicate rows each get their own position. Existing ``sequence_id`` and ``offset``
    columns are replaced; all other columns are preserved. Empty input returns an empty result.

    Raises ``DataError`` if a length is null or outside the range 1 to ``capacity``.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"))
    histogram = dict(
        collect_bounded(pieces.groupBy("length").count(), capacity, "piece lengths")
    )
    if not all(length is not None and 1 <= length <= capacity for length in histogram):
        raise DataError(f"Every piece must have 1 to {capacity} tokens.")
    placements = PackingPlan(histogram, capacity).placements
    plan_df = create_local_df(
        pieces.sparkSession,
        placements,
        ", ".join(f"{name} long" for name in Placement._fields),
    )

    keyed_df = pieces.select(
        "length",
        F.struct("doc_id", "piece").alias("name"),
        F.struct("*").alias("original"),
    )
    ordered = OrderedRows.at_random(
        keyed_df, ["length"], "name", max(histogram.values(), default=0), seed
    )
    ranked_df = ordered.numbered("number").derive(rank=F.col("number") - 1).result()
    return (
        ranked_df.join(broadcast_if_small(plan_df, len(placements)), "length")
        .where("first_rank <= rank and rank < end_rank")
        .selectExpr(
            "original.*",
            "first_sequence + (rank - first_rank) div each as sequence_id",
            "offset + (rank - first_rank) % each * length as offset",
        )
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one training row per sequence: ``sequence_id``, ``length``, binary ``ids`` and ``pieces`` metadata."""
    sorted_parts = F.array_sort(
        F.collect_list(F.struct("offset", "length", "doc_id", "piece", "ids"))
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), sorted_parts.alias("parts"))
        .select(
            "sequence_id",
            "length",
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.transform("parts", lambda part: part.dropFields("ids")).alias("pieces"),
        )
    )
